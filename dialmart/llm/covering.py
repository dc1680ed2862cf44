"""A covering code for 64-bit fingerprints: the direct sum of three binary Golay codes.

The Golay code is perfect: every 23-bit string is within Hamming distance 3 of exactly one of its
4,096 codewords. A fingerprint is split into three segments, each treated as a 23-bit string. An
*anchor* consists of one codeword per segment, so the covering radius is 3 + 3 + 3. The *home*
anchor is the nearest one: the unique anchor within distance 3 in every segment.

If two fingerprints differ in d bits, each is within the covering radius plus d of the other's home
anchor. More precisely, its distance in each segment exceeds that segment's radius by at most the
number of bits that differ there. Bounding the excess per segment leaves about 120 anchors for
d = 2.
"""

from itertools import combinations, product

import numpy as np

from dialmart.llm.arrays import concat_ranges, runs

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH = 23
_CHECK_BITS = 11
_DATA_BITS = 12
PART_RADIUS = 3
# (bit offset, width) of each fingerprint segment.
_BIT_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class CoveringCode:
    """Maps fingerprints to their nearest anchor or to all within the radius plus `distance`."""

    def __init__(self, distance: int):
        if not 0 <= distance <= 4:
            raise ValueError("the distance must be from 0 to 4 bits")
        self.distance = distance
        extra_weights = ([PART_RADIUS + excess] for excess in range(1, distance + 1))
        self._flips = [
            _flips_by_syndrome(weights)
            for weights in (range(PART_RADIUS + 1), *extra_weights)
        ]

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the home (nearest) anchor of each fingerprint."""
        return sum(
            self._words(fingerprints, segment, 0)[:, 0]
            for segment in range(len(_BIT_SEGMENTS))
        )

    def anchors(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a row of anchors per fingerprint, home first. Negative entries are padding."""
        excesses = range(self.distance + 1)
        low, middle, high = (
            [self._words(fingerprints, segment, excess) for excess in excesses]
            for segment in range(len(_BIT_SEGMENTS))
        )
        combined = (
            low[a][:, :, None, None]
            | middle[b][:, None, :, None]
            | high[c][:, None, None, :]
            for a, b, c in product(excesses, repeat=3)
            if a + b + c <= self.distance
        )
        return np.hstack(
            [anchors.reshape(len(fingerprints), -1) for anchors in combined]
        )

    def _words(self, fingerprints: np.ndarray, segment: int, excess: int) -> np.ndarray:
        """Return the codewords `excess` bits beyond a segment's radius (within it if 0).

        Their data bits are shifted to the segment's position in an anchor. Rows are padded with -1.
        """
        offset, width = _BIT_SEGMENTS[segment]
        bits = (fingerprints >> offset) & ((1 << width) - 1)
        error_patterns = self._flips[excess][_syndromes(bits)]
        data_bits = (bits[:, None] ^ error_patterns) >> _CHECK_BITS
        return np.where(error_patterns < 0, -1, data_bits << (segment * _DATA_BITS))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(_DATA_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _flips_by_syndrome(weights: range | list[int]) -> np.ndarray:
    """Build a syndrome table of all error patterns with these Hamming weights, padded with -1."""
    bits = [1 << position for position in range(_LENGTH)]
    patterns = np.array(
        [sum(combo) for weight in weights for combo in combinations(bits, weight)]
    )
    patterns = patterns[np.argsort(_syndromes(patterns), kind="stable")]
    syndromes = _syndromes(patterns)
    starts, lengths = runs(syndromes)
    table = np.full((1 << _CHECK_BITS, lengths.max()), -1, np.int32)
    table[syndromes, concat_ranges(np.zeros_like(starts), lengths)] = patterns
    return table
