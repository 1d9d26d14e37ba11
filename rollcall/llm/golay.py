"""Fuzzy hashing of 23-bit words with the perfect binary Golay code.

Every 23-bit word is within Hamming distance three of exactly one of the 4,096 codewords. A word at
distance three has five more codewords at distance four. So if two words differ in one bit, the
nearest codeword of each is among the nearby codewords of the other.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
NEARBY_DISTANCE = 4
NEARBY_CODEWORDS = 6


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    remainders = words.astype(np.int64)
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        remainders ^= (remainders >> bit & 1) * (
            GENERATOR_POLYNOMIAL << bit - CHECK_BITS
        )
    return remainders


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table of error patterns by syndrome, lowest weight first, padded by repetition."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(NEARBY_DISTANCE + 1)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    errors_by_syndrome = [[] for _ in range(1 << CHECK_BITS)]
    for error, syndrome in zip(errors, compute_syndromes(np.array(errors))):
        errors_by_syndrome[syndrome].append(error)
    return np.array(
        [
            (patterns * NEARBY_CODEWORDS)[:NEARBY_CODEWORDS]
            for patterns in errors_by_syndrome
        ],
        np.int32,
    )


ERROR_PATTERNS = _build_error_patterns()


def compute_fuzzy_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute one to six keys per word, such that words differing in one bit share a key.

    Returns three arrays with one entry per key: the position of its word, the 12-bit codeword
    index, and whether it is the word's nearest codeword. Two neighbouring words both emit the
    smaller of their nearest codewords, so indices greater than a word's nearest are omitted.
    """
    nearby_indices = (
        words.astype(np.int64)[:, None] ^ ERROR_PATTERNS[compute_syndromes(words)]
    ) >> CHECK_BITS
    keep_mask = nearby_indices < nearby_indices[:, :1]
    keep_mask[:, 0] = True
    positions, ranks = np.nonzero(keep_mask)
    return positions, nearby_indices[keep_mask], ranks == 0
