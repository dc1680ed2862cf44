"""Test encoding against the reference tokenizer and sequence packing with a round trip."""

import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialmart.llm.packing import TournamentTree, assemble_sequences, pack_documents
from dialmart.llm.queries import packed_pieces
from dialmart.llm.tokens import TextEncoder, read_tokenizer
from dialmart.scratch import checkpoint
from tests.llm.corpus import create_corpus_df, make_edge_case_documents, collect_records
from tests.support import data_dir

EDGE_CASE_FRAGMENTS = [
    *"ab1.'é中😀 \n\t\r\x1c\x85\xa0    　à¿",
    "'s",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer())


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(encoder, texts) == expected


def test_encodes_whole_text_when_word_splitting_is_unsupported():
    config = json.loads(read_tokenizer())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one\ntwo three"
    config_json = json.dumps(config)
    assert encode_texts(TextEncoder(config_json), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids
    ]


def test_tournament_tree_matches_first_fit():
    sizes = random.Random(1).choices(range(1, 101), k=500)
    tree = TournamentTree(len(sizes), 100)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 100
        )
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size
    with pytest.raises(ValueError):
        tree.place(101)


def test_packing_round_trips_all_documents(spark, tokenizer):
    rows = make_edge_case_documents()
    packed_df = checkpoint(
        pack_documents(create_corpus_df(spark, rows, clashing=True), 96, group_docs=4)
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df, 96, 7))
    }

    actual, lengths = Counter(), defaultdict(dict)
    for piece in collect_records(packed_df):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["token_ids"], "<u4")
        piece_tokens = tuple(ids[piece["offset"] :][: piece["length"]].tolist())
        actual[piece["doc_id"], piece["doc_tokens"], piece["start"], piece_tokens] += 1
        lengths[piece["sequence_id"]][piece["offset"]] = piece["length"]

    expected = Counter()
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 96):
            expected[
                row["doc_id"], len(ids), start, tuple(ids[start : start + 96])
            ] += 1
    assert actual == expected

    for sequence_id, sequence in sequences.items():
        n_tokens = sequence["n_tokens"]
        ids = np.frombuffer(sequence["token_ids"], "<u4")
        offsets = [*sequence["piece_offsets"], n_tokens]
        assert offsets[0] == 0 and lengths[sequence_id] == {
            a: b - a for a, b in pairwise(offsets)
        }
        assert (
            len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 96)
            and (ids[n_tokens:] == 7).all()
        )


def test_packs_corpus_with_low_padding_overhead(spark, tokenizer):
    corpus_dir = data_dir("sf0.001")
    pieces = packed_pieces(spark, corpus_dir).toPandas()
    assert pieces.length.sum() > 0.98 * 2048 * pieces.sequence_id.nunique()

    doc_id, text = spark.read.parquet(f"{corpus_dir}/documents.parquet").first()[:2]
    ids = np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1][:2048], "<u4"
    )
    first_piece = pieces[(pieces.doc_id == doc_id) & (pieces.start == 0)]
    assert first_piece.ids_crc32.item() == zlib.crc32(ids.tobytes())


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(assemble_sequences(pack_documents(create_corpus_df(spark, []))))
        == []
    )
