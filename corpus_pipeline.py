"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the document columns and pass extra columns through unchanged, regardless of name.
No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm.languages import filter_by_language_score, train_language_model
from dialmart.llm.mixing import apply_mix, plan_mix
from dialmart.llm.packing import pack_documents
from dialmart.llm.queries import MIX_SHARE, SOURCE_WEIGHTS
from dialmart.llm.simhash import drop_near_duplicates
from dialmart.llm.substrings import find_repeats, strip_repeats
from dialmart.scratch import Workspace, materialise
from dialmart.sources.datasets import get_table_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 for every language in `lang`.

    Texts that are null, empty or contain no letters are dropped. A null `lang` only excludes the
    row from training, but if every `lang` is null, the model has no languages and all rows are
    dropped. Ties are broken by language name, ascending. Duplicate rows and rows with null ids are
    scored independently on their text.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the lowest id per SimHash cluster.

    All texts without words, including nulls, form one cluster. Null ids sort last. If different
    texts in a cluster share an id, the one with the lowest hash is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes also found in a lower-id document, and update `n_chars`.

    Documents whose text is null or ends up empty are dropped. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Null ids sort last.
    """
    stripped_df = strip_repeats(docs, find_repeats(docs, min_bytes=50))
    return stripped_df.filter(F.col("text") != "").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target.

    Null is treated as its own source. Texts without words are dropped. Duplicate rows and rows with
    null ids count as separate documents. A fixed seed breaks ties between equal-length documents.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS, MIX_SHARE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and position in a 2,048-token sequence.

    Duplicate documents and rows with null ids are all packed. A null or empty text yields only the
    end token. A fixed seed orders chunks of equal length. Extra columns are dropped.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each output as Parquet."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs, previous_docs = workspace.save(stage(spark, docs, sf_dir)), docs
            workspace.release(previous_docs)
        return materialise(final_stage(spark, docs, sf_dir))
