"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi mo".split(),
    "bb": "brü sch ung ver ach ein lich ter den wal".split(),
    "cc": "да но ли ва по ре ст ми ко жи".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score size copies kept key row cut found fingerprint component_id text_hash votes quality "
    "n_words unit rows training start length offset lot group token_ids rank target place data"
).split()


def generate_text(seed: int, word_count: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def document(doc_id: int | None, text: str | None, lang="aa", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents(long_words: int = 30_000) -> list[dict]:
    """Return documents covering nulls, empty and long texts, and duplicate texts, rows and IDs."""
    return [
        document(-5, generate_text(1, 80)),
        document(1, None),
        document(2, ""),
        document(3, " \t\n\x0b\x0c\r"),
        document(4, "One"),
        document(5, "Two Words   here\x1c\x00"),
        document(6, "É É É É é é\n\nÉ É É É é é\n 😀 #*$%&|<>", lang=None),
        document(7, generate_text(2, long_words), source=None),
        document(8, generate_text(1, 80)),
        document(9, generate_text(3, 70, "bb"), "bb", "books"),
        document(9, generate_text(3, 70, "bb"), "bb", "books"),
        document(9, generate_text(4, 60, "cc"), "cc", "books"),
        document(None, generate_text(5, 60)),
        document(None, generate_text(1, 80)),
        document(2**62, generate_text(6, 55, "cc"), "cc", "Zines"),
    ]


def create_corpus_df(
    spark: SparkSession, rows: list[dict], clashing: bool = False
) -> DataFrame:
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
        if clashing
        else docs
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
