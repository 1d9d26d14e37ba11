"""Bit-plane encoding of integer vectors, for dot products using bitwise AND and popcount.

Plane ``p`` of a vector holds bit ``p`` of each component, packed 64 components per word. Components
use two's complement, so plane ``p`` has weight ``2 ** p``, except for the last (sign) plane, which
has weight ``-2 ** p``. Plane arrays have shape ``(vectors, planes, words)``.
"""

import numpy as np
import pyarrow as pa

WORD_BITS = 64


def count_required_planes(vectors: np.ndarray) -> np.ndarray:
    """Return the number of planes each vector needs, including the sign plane."""
    return np.frexp(np.maximum(vectors, ~vectors).max(axis=1))[1] + 1


def pack_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack integer vectors into bit planes, using the largest bit width that any of them needs."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % WORD_BITS)])
    plane_bits = (
        padded >> plane & 1
        for plane in range(count_required_planes(vectors).max(initial=1))
    )
    return np.stack(
        [np.packbits(bits, axis=1, bitorder="little") for bits in plane_bits], 1
    ).view("<u8")


def sum_components(planes: np.ndarray) -> np.ndarray:
    """Sum the vectors element-wise by counting the set bits at each position."""
    bits = np.unpackbits(
        np.ascontiguousarray(planes).view(np.uint8), axis=2, bitorder="little"
    )
    return _plane_weights(planes) @ bits.sum(axis=0, dtype=np.int64)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise dot products, broadcasting ``right`` if it is a single vector."""
    products = np.zeros(len(left), np.int64)
    left_weights = _plane_weights(left)
    for plane, weight in enumerate(_plane_weights(right)):
        popcounts = np.bitwise_count(left & right[:, plane : plane + 1])
        products += weight * np.einsum("vpw,p->v", popcounts, left_weights)
    return products


def to_list_array(vectors: np.ndarray) -> pa.ListArray:
    """Encode each vector for storage as a list of words, keeping only the planes it needs."""
    planes = pack_planes(vectors)
    plane_counts = count_required_planes(vectors)
    required_planes = planes[np.arange(planes.shape[1]) < plane_counts[:, None]]
    offsets = np.append(0, np.cumsum(plane_counts)) * planes.shape[2]
    return pa.ListArray.from_arrays(offsets, required_planes.ravel().view(np.int64))


def from_list_array(encoded: pa.ListArray, dimensions: int) -> np.ndarray:
    """Decode stored vectors into bit planes, sign-extending them to a common bit width."""
    words_per_plane = -(-dimensions // WORD_BITS)
    plane_counts = encoded.value_lengths().to_numpy() // words_per_plane
    plane_indices = np.minimum(
        np.arange(plane_counts.max(initial=1)), plane_counts[:, None] - 1
    )
    row_indices = (np.cumsum(plane_counts) - plane_counts)[:, None] + plane_indices
    return (
        encoded.flatten()
        .to_numpy()
        .view("<u8")
        .reshape(-1, words_per_plane)[row_indices]
    )


def _plane_weights(planes: np.ndarray) -> np.ndarray:
    weights = 1 << np.arange(planes.shape[1])
    weights[-1] *= -1
    return weights
