"""Word shingle sets, and the MinHash signatures and parity sketches used to compare them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import lengths_to_offsets, splitmix64, slice_by_bytes

register_module_by_value(__name__)

SKETCH_BITS_PER_SHINGLE = 4

_SLICE_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``width`` words.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces an empty set.
    """
    for rows in slice_by_bytes(texts, _SLICE_BYTES):
        word_hashes, offsets = _hash_words(texts[rows])
        shingles = _hash_windows(word_hashes, width)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if end - start < width:
                yield _hash_windows(word_hashes[start:end], max(end - start, 1))
            else:
                sorted_hashes = np.sort(shingles[start : end - width + 1])
                yield sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]


def minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a non-empty set. Each odd multiplier defines a permutation of the hashes."""
    starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
    minima = [
        (multipliers[:, None] * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
            axis=1
        )
        for start in starts
    ]
    return np.minimum.reduce(minima)


def intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return int(np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit, packed into a power-of-two number of 64-bit words.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the size of the symmetric difference
    (Sandes, Teodoro and Melo, 2017). This allows candidate pairs to be pruned with no false negatives.
    """
    n_bits = max(64, 1 << (SKETCH_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    flip_counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


class Sketches:
    """Parity sketches stacked by width for vectorized one-to-many comparison."""

    def __init__(self, sketches: list[bytes]) -> None:
        self._widths = np.array([len(sketch) // 8 for sketch in sketches])
        self._places = np.empty_like(self._widths)
        self._stacks = {}
        for width in np.unique(self._widths):
            rows = np.flatnonzero(self._widths == width)
            self._places[rows] = np.arange(len(rows))
            self._stacks[width] = np.frombuffer(
                b"".join(sketches[row] for row in rows), np.uint64
            ).reshape(-1, width)

    def differences(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference size between the set at ``row`` and each candidate."""
        distances = np.empty(len(candidates), np.int64)
        for width in np.unique(self._widths[candidates]):
            mask = self._widths[candidates] == width
            common_width = min(width, self._widths[row])
            diff_bits = self._folded(candidates[mask], common_width) ^ self._folded(
                np.array([row]), common_width
            )
            distances[mask] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the sketches at ``rows``, which must all be equally wide, down to ``width`` words."""
        stack = self._stacks[self._widths[rows[0]]][self._places[rows]]
        return np.bitwise_xor.reduce(stack.reshape(len(rows), -1, width), axis=1)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return (
        hashes[encoded.indices.to_numpy()[non_empty]],
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        hashes = (
            hashes * np.uint64(0xD1342543DE82EF95)
            + word_hashes[position : position + len(hashes)]
        )
    return splitmix64(hashes)
