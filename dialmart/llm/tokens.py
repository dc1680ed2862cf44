"""Tokenize whole texts, with a per-task cache of the token ids of each distinct word."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dialmart.llm.arrays import encode, find_positions
from dialmart.llm.texts import binary_array, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 24 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, defaulting to the byte-level one in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class TextEncoder:
    """Caching encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges across the space before a word, so texts are split
    there and token ids are cached per segment. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _splits_at_spaces(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_boundaries(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        codes, distinct_words = encode(binary_array(data, word_offsets))
        ids = self._ids_of(distinct_words).take(codes)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return ids.flatten().to_numpy(), token_offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        positions = find_positions(self._words, words)
        uncached_words = words.filter(positions < 0)
        positions[positions < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in uncached_words.cast(pa.string()).to_numpy(zero_copy_only=False)
        ]
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, self._ids.type)])
        return self._ids.take(positions)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed that follows a character known not to be whitespace.

    Non-ASCII whitespace ends in a byte from 0x80 to 0xAF, and is either three bytes long or starts
    with 0xC2.
    """
    last_byte = data[1:-1]
    second_last_byte = data[:-2]
    non_whitespace = (
        ((last_byte > 0x20) & (last_byte < 0x7F))
        | (last_byte > 0xAF)
        | (second_last_byte > 0xC2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = non_whitespace & (
        (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
    )
    return is_boundary
