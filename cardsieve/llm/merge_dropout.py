"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

Text is first split into characters. A priority queue holds the adjacent merges allowed by the vocabulary,
highest score first and leftmost on ties. A merge is permanently dropped if a hash of the seed, document id,
position in the text and merged piece falls below the dropout rate. Segmentations therefore vary by seed
but are deterministic across executions and clusters. At rate 0 they match SentencePiece's output.

A merge never spans two characters that are not adjacent in any piece, so a text splits into independent runs,
each with its own queue. Short runs are vectorized as the rows of a matrix, and long runs use a heap.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from cardsieve.defaults import SEED
from cardsieve.errors import ConfigurationError
from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    splitmix64,
    slice_by_bytes,
    slice_by_weight,
    sanitize_text,
)

register_module_by_value(__name__)

_SPACE_MARK = "▁"
_PROBE = "Ａ  b\t "
_SLICE_BYTES = _WINDOW_CHARS = 1 << 19
_MATRIX_WIDTHS = (1, 8, 16, 64)
_UNKNOWN, _MERGED_AWAY = -1, -2
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """Model lookup tables. ``merged`` and ``priority`` align with ``pairs``, plus a final entry for unknown pairs."""

    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    priority: np.ndarray
    spellings: pa.BinaryArray
    unknown_id: int
    prefix: str

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each id pair's index in ``pairs``, or -1 if the ids neither merge nor are adjacent in any piece."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)


def load_model(spark: SparkSession, path: str) -> Broadcast:
    """Load a SentencePiece BPE model on the driver and broadcast its lookup tables."""
    return spark.sparkContext.broadcast(tuple(read_vocabulary(path)))


def encode(
    docs: DataFrame, model: Broadcast, dropout: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Tokenize the full text of each row of ``docs``, returning ``doc_id``, token ``ids`` and a ``lossless`` flag.

    ``lossless`` is a round-trip decoding check. Null text is treated as empty and yields no ids. Out-of-vocabulary
    characters use byte fallback, as does a literal U+2581, which would otherwise decode to a space. Duplicate rows
    get identical ids.
    """
    if not 0 <= dropout <= 1:
        raise ConfigurationError(f"The dropout rate must be from 0 to 1, not {dropout}")

    def encode_batches(batches):
        vocabulary = Vocabulary(*model.value)
        for batch in batches:
            for chunk in (
                batch[rows] for rows in slice_by_bytes(batch["text"], _SLICE_BYTES)
            ):
                ids = encode_texts(
                    vocabulary,
                    chunk["text"].to_pylist(),
                    chunk["key"].to_numpy(),
                    dropout,
                )
                lossless = pc.equal(
                    decode_ids(vocabulary, ids), chunk["text"].cast(pa.binary())
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": ids, "lossless": lossless}
                )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    keyed = texts.withColumn("key", xxhash64(lit(seed), "doc_id"))
    return keyed.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, lossless boolean"
    )


def decode(encoded: DataFrame, model: Broadcast) -> DataFrame:
    """Decode each row of ``encoded`` (doc_id, ids) to ``doc_id`` and ``text``. Null ``ids`` produce null text.

    Control pieces are omitted, null and out-of-range ids decode to the model's unknown marker, and invalid UTF-8
    bytes become U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(*model.value)
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                decode_ids(vocabulary, ids[rows])
                for rows in slice_by_weight(lengths, _SLICE_BYTES)
            ]
        )

    text = make_valid_utf8(
        arrow_udf(decode_batch, "binary")(col("ids").cast("array<int>")).cast("string")
    )
    return encoded.select("doc_id", when(isnotnull("ids"), text).alias("text"))


def read_vocabulary(path: str) -> Vocabulary:
    """Build lookup tables from a model file. Lossless encoding requires byte fallback and no normalization."""
    model = SentencePieceProcessor(model_file=path)
    all_ids = range(model.vocab_size())
    prefix, probe, suffix = (
        model.normalize(_PROBE).replace(_SPACE_MARK, " ").partition(_PROBE)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not probe or suffix or not all(map(model.is_byte, byte_ids)):
        raise ConfigurationError(
            f"{path} loses text: it normalises, or has no pieces for bytes"
        )

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(i): i
        for i in all_ids
        if not any(check(i) for check in special_checks)
    }
    _, ranks = np.unique([-model.get_score(i) for i in all_ids], return_inverse=True)
    character_ids = np.full(0x110000, _UNKNOWN, np.int32)
    pairs = {}
    for piece, piece_id in pieces.items():
        if len(piece) == 1:
            character_ids[ord(piece.replace(_SPACE_MARK, " "))] = piece_id
        for split in range(1, len(piece)):
            if piece[split - 1] in pieces and piece[split] in pieces:
                pairs.setdefault(
                    pieces[piece[split - 1]] << 32 | pieces[piece[split]],
                    (_UNKNOWN, _NO_MERGE),
                )
            if piece[:split] in pieces and piece[split:] in pieces:
                pairs[pieces[piece[:split]] << 32 | pieces[piece[split:]]] = (
                    piece_id,
                    ranks[piece_id],
                )

    bytes_by_id = {
        piece_id: piece.replace(_SPACE_MARK, " ").encode()
        for piece, piece_id in pieces.items()
    }
    bytes_by_id |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    bytes_by_id[model.unk_id()] = model.decode([model.unk_id()]).encode()
    merged, priority = np.array(
        [*pairs.values(), (_UNKNOWN, _NO_MERGE)], np.int32
    ).T.copy()
    piece_bytes = pa.array([bytes_by_id.get(i, b"") for i in all_ids])
    return Vocabulary(
        character_ids,
        np.array(byte_ids),
        pd.Index(list(pairs)),
        merged,
        priority,
        piece_bytes,
        model.unk_id(),
        prefix,
    )


def encode_texts(
    vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode each text to token ids, using its 64-bit key to seed the merge dropout."""
    texts = [vocabulary.prefix + text if text else "" for text in texts]
    offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    symbols = vocabulary.character_ids[code_points]
    for start, stop in pairwise(
        [0, *_window_starts(vocabulary, symbols), len(symbols)]
    ):
        window_offsets = np.clip(offsets, start, stop)
        position_keys = np.repeat(
            keys - offsets[:-1], np.diff(window_offsets)
        ) + np.arange(start, stop)
        _BpeMerger(
            vocabulary, symbols[start:stop], position_keys.view(np.uint64), dropout
        ).run(window_offsets - start)

    is_unknown = symbols == _UNKNOWN
    n_ids = (symbols >= 0).astype(np.int8)
    n_ids[is_unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[is_unknown], side="right"
    )
    ids = np.repeat(symbols, n_ids)
    fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
    ids[ids == _UNKNOWN] = vocabulary.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    return to_list_array(ids, lengths_to_offsets(segment_sums(n_ids, offsets)))


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.BinaryArray:
    """Decode each list of token ids to UTF-8 bytes."""
    flat_ids = ids.flatten().fill_null(_UNKNOWN).to_numpy()
    is_known = (flat_ids >= 0) & (flat_ids < len(vocabulary.spellings))
    piece_bytes = vocabulary.spellings.take(
        np.where(is_known, flat_ids, vocabulary.unknown_id)
    )
    texts = pc.binary_join(
        to_list_array(
            piece_bytes, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ),
        b"",
    )
    unprefixed = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(texts, vocabulary.prefix), unprefixed, texts)


def _window_starts(vocabulary: Vocabulary, symbols: np.ndarray) -> Iterator[int]:
    """Yield run boundaries at roughly even intervals, so very long texts can be merged one window at a time."""
    for position in range(_WINDOW_CHARS, len(symbols), _WINDOW_CHARS):
        lookahead = symbols[position - 1 : position + _WINDOW_CHARS // 4]
        yield from position + np.flatnonzero(
            vocabulary.find(lookahead[:-1], lookahead[1:]) == -1
        )[:1]


class _BpeMerger:
    """Applies BPE merges to a window of symbols stored as a doubly linked list.

    Each symbol, and its candidate merge with the next symbol, is indexed by the position of its first character.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ) -> None:
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.places = position_keys
        self.dropout = dropout
        self.entries = np.append(vocabulary.find(symbols[:-1], symbols[1:]), -1)
        self.following = np.arange(1, len(symbols) + 2)
        self.preceding = self.following - 2

    def run(self, offsets: np.ndarray) -> None:
        """Process all merges for the texts delimited by ``offsets``, updating the symbols in place."""
        is_boundary = np.append(True, self.entries[: len(self.symbols)] == -1)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        buckets = np.searchsorted(_MATRIX_WIDTHS, ends - starts)
        for bucket, width in enumerate(_MATRIX_WIDTHS[1:], 1):
            self._side_by_side(
                starts[buckets == bucket], ends[buckets == bucket], width
            )
        if len(long_runs := np.flatnonzero(buckets == len(_MATRIX_WIDTHS))):
            merge_results = zip(
                self.vocabulary.priority.tolist(), self.vocabulary.merged.tolist()
            )
            merges = dict(zip(self.vocabulary.pairs.tolist(), merge_results))
            for run in long_runs:
                self._with_heap(slice(starts[run], ends[run]), merges)

    def _is_kept(self, position_keys, piece_ids):
        """Return whether each merge is kept after dropout. Accepts arrays or scalars."""
        return (
            splitmix64(position_keys + (piece_ids << 40)) >> 32 >= self.dropout * 2**32
        )

    def _merge(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols at ``left`` with their successors. Return the old and new successor positions."""
        right = self.following[left]
        new_right = self.following[right]
        self.symbols[left], self.symbols[right] = (
            self.vocabulary.merged[self.entries[left]],
            _MERGED_AWAY,
        )
        self.following[left], self.preceding[new_right] = new_right, left
        return right, new_right

    def _propose(self, left: np.ndarray) -> np.ndarray:
        """Refresh the candidate merges of ``left`` with their current successors and return their priorities."""
        self.entries[left] = entries = self.vocabulary.find(
            self.symbols[left], self.symbols[self.following[left]]
        )
        return self.vocabulary.priority[entries]

    def _side_by_side(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        positions = starts[:, None] + np.arange(width)
        entries = np.where(
            positions < ends[:, None] - 1, self.entries.take(positions, mode="clip"), -1
        )
        priorities = self.vocabulary.priority[entries]
        flat_priorities = priorities.ravel()
        shifts = width * np.arange(len(starts)) - starts
        active = np.arange(len(starts))
        while len(active):
            left = starts[active] + priorities.take(active, axis=0).argmin(axis=1)
            pending = np.flatnonzero(
                flat_priorities[left + shifts[active]] != _NO_MERGE
            )
            active, left = active[pending], left[pending]
            flat_priorities[left + shifts[active]] = _NO_MERGE

            piece_ids = self.vocabulary.merged[self.entries[left]].astype(np.uint64)
            accepted = np.flatnonzero(self._is_kept(self.places[left], piece_ids))
            runs, left = active[accepted], left[accepted]
            shift, (right, new_right) = shifts[runs], self._merge(left)
            flat_priorities[right + shift] = _NO_MERGE
            for in_bounds, pair_starts in (
                (new_right < ends[runs], left),
                (left > starts[runs], self.preceding[left]),
            ):
                in_bounds = np.flatnonzero(in_bounds)
                flat_priorities[pair_starts[in_bounds] + shift[in_bounds]] = (
                    self._propose(pair_starts[in_bounds])
                )

    def _with_heap(self, run: slice, merges: dict[int, tuple[int, int]]) -> None:
        # The trailing _UNKNOWN is a sentinel for both ends: after the last symbol and, at index -1, before the first.
        symbols = [*self.symbols[run].tolist(), _UNKNOWN]
        position_keys = self.places[run].tolist()
        heap = []
        following = [*range(1, len(symbols)), 0]
        preceding = list(range(-1, len(position_keys)))

        def lookup_merge(left: int) -> tuple[int, int]:
            return merges.get(
                symbols[left] << 32 | symbols[following[left]], (_NO_MERGE, _UNKNOWN)
            )

        def push_candidate(left: int) -> None:
            priority, piece_id = lookup_merge(left)
            if priority != _NO_MERGE:
                heapq.heappush(heap, (priority, left, piece_id))

        for left in range(len(position_keys)):
            push_candidate(left)
        while heap:
            priority, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == (priority, piece_id) and self._is_kept(
                position_keys[left], piece_id
            ):
                right = following[left]
                symbols[left], symbols[right] = piece_id, _MERGED_AWAY
                following[left], preceding[following[right]] = following[right], left
                push_candidate(preceding[left])
                push_candidate(left)
        self.symbols[run] = symbols[:-1]
