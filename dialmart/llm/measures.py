"""Character, word, line and repetition counts used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from dialmart.llm.arrays import encode, to_numpy_mask, factorize_pairs
from dialmart.llm.texts import flatten_bytes, apply_text_udf, split_words

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that the text holds twice or more",
    "n_lines": "lines with a word",
    "dup_line_chars": "code points in the repeated lines",
    "n_letters": "ASCII letters and characters beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words of letters that are not all capitals, with ordinary punctuation",
    "n_top_word": "occurrences of the most frequent word",
}

_CHAR_CLASSES = {
    "space": string.whitespace.encode(),
    "small": string.ascii_lowercase.encode(),
    "capital": string.ascii_uppercase.encode(),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
    "continuation": bytes(range(0x80, 0xC0)),
    "wide": bytes(range(0xC0, 0x100)),
}
_PLAIN_WORD_PATTERN = r"^[\"'(¿¡«“]?\pL(?:[-'’]?[\p{Ll}\p{Lo}\pM])*[\"')»”]?[.,;:!?]?$"


def text_measures(text: Column | str = "text") -> Column:
    """Return a struct column of `MEASURES` for the full text. All are 0 for null or empty text."""
    return apply_text_udf(
        _compute_measures, ", ".join(f"{name} bigint" for name in MEASURES), text
    )


def _compute_measures(texts: pa.Array) -> pa.Array:
    measures = _character_counts(texts) | _word_counts(texts) | _line_counts(texts)
    columns = [measures[name].astype(np.int64) for name in MEASURES]
    return pa.StructArray.from_arrays(columns, names=list(MEASURES))


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    bin_idx = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    histogram = np.bincount(bin_idx, minlength=256 * len(texts)).reshape(-1, 256)
    counts = {
        name: histogram[:, list(members)].sum(axis=1)
        for name, members in _CHAR_CLASSES.items()
    }
    return {
        "word_chars": np.diff(offsets) - counts["space"] - counts["continuation"],
        "n_symbols": counts["symbol"],
        "n_letters": counts["small"] + counts["capital"] + counts["wide"],
        "n_capitals": counts["capital"],
        "n_exclamations": counts["exclamation"],
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, doc_idx = split_words(texts)
    word_ids, vocabulary = encode(words)
    is_plain = to_numpy_mask(pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN))[
        word_ids
    ]

    doc_word_ids = factorize_pairs(doc_idx, word_ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, doc_idx, np.bincount(doc_word_ids)[doc_word_ids])

    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    trigram_ids = factorize_pairs(
        factorize_pairs(doc_word_ids[starts], word_ids[starts + 1]),
        word_ids[starts + 2],
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return {
        "n_words": np.bincount(doc_idx, minlength=len(texts)),
        "n_plain_words": np.bincount(doc_idx[is_plain], minlength=len(texts)),
        "n_repeat_words": np.bincount(doc_idx[is_repeated], minlength=len(texts)),
        "n_top_word": top_word_counts,
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    is_nonblank = to_numpy_mask(
        pc.not_equal(pc.ascii_trim_whitespace(line_lists.flatten()), "")
    )
    lines = line_lists.flatten().filter(is_nonblank)
    doc_idx = pc.list_parent_indices(line_lists).to_numpy()[is_nonblank]
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(factorize_pairs(doc_idx, encode(lines)[0]), return_index=True)[1]
    ] = False
    duplicate_lengths = pc.utf8_length(lines.filter(is_duplicate)).to_numpy()
    return {
        "n_lines": np.bincount(doc_idx, minlength=len(texts)),
        "n_dup_lines": np.bincount(doc_idx[is_duplicate], minlength=len(texts)),
        "dup_line_chars": np.bincount(
            doc_idx[is_duplicate], duplicate_lengths, len(texts)
        ),
    }
