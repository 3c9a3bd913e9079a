"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus repeat, so texts are split at word boundaries and each worker tokenizes each distinct
segment once. Assembling the ids from cached segments is several times faster and gives the same result.
"""

import hashlib
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cardsieve.errors import ConfigurationError
from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import (
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    slice_by_bytes,
)

register_module_by_value(__name__)

# Bytes of text to encode at a time, and bytes of uncached segments to pass to each tokenizer call.
SLICE_BYTES = 4 << 20
_BYTES_PER_CALL = 64 << 10
# Size limit of each worker's segment cache. Entries are never evicted, since common segments appear early.
_CACHE_BYTES = 32 << 20
# Detects tokenizers that merge across word boundaries: they produce different ids when this text is split.
_PROBE_TEXT = "It's 42  degrees,\n\n in  Köln, e.g., of the U.S. -- isn't it?\nNo.\n\nSee self.name,a,b at x.com 東京 . "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            "Name the folder of the tokenizers, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer for use in tasks. Its ``version`` is the file's stem plus a prefix of its SHA-256.

    A worker reuses one copy of a broadcast across tasks, so the segment cache is stored with the tokenizer.
    """

    version: str
    shipped: Broadcast
    by_segments: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextEncoder":
        """Load a tokenizer on the driver and broadcast it, with truncation and padding disabled.

        Falls back to tokenizing whole texts if splitting the probe into segments changes its token ids.
        """
        content = Path(path).read_bytes()
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        ids_match = (
            _encode(tokenizer, _split_segments(probe)[0]).flatten()
            == _encode(tokenizer, probe).flatten()
        )
        version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        state = SimpleNamespace(
            tokenizer=tokenizer,
            known=probe[:0],
            known_ids=_encode(tokenizer, probe[:0]),
        )
        return cls(
            version,
            spark.sparkContext.broadcast(state),
            ids_match and tokenizer.pre_tokenizer is not None,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and per-text offsets. No special tokens are added."""
        token_ids, segment_indices, text_offsets = self._dictionary(texts)
        counts = segment_sums(
            token_ids.value_lengths().to_numpy()[segment_indices], text_offsets
        )
        return token_ids.take(segment_indices).flatten().to_numpy(), lengths_to_offsets(
            counts
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each non-null text."""
        token_ids, segment_indices, text_offsets = self._dictionary(texts)
        return segment_sums(
            token_ids.value_lengths().to_numpy()[segment_indices], text_offsets
        )

    def _dictionary(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return a lookup table of token ids, each segment's index into it, and each text's segment offsets."""
        segments, text_offsets = (
            _split_segments(texts)
            if self.by_segments
            else (texts, np.arange(len(texts) + 1))
        )
        state = self.shipped.value
        dict_encoded = segments.cast(pa.string()).dictionary_encode()
        cache_to_dict = (
            pc.index_in(state.known, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        dict_to_cache = np.full(len(dict_encoded.dictionary), -1, np.int32)
        dict_to_cache[cache_to_dict[cache_to_dict >= 0]] = np.flatnonzero(
            cache_to_dict >= 0
        )

        uncached = dict_encoded.dictionary.filter(pa.array(dict_to_cache < 0))
        dict_to_cache[dict_to_cache < 0] = len(state.known) + np.arange(len(uncached))
        token_ids = pa.concat_arrays(
            [state.known_ids, _encode(state.tokenizer, uncached)]
        )
        if token_ids.nbytes + state.known.nbytes + uncached.nbytes <= _CACHE_BYTES:
            state.known, state.known_ids = (
                pa.concat_arrays([state.known, uncached]),
                token_ids,
            )
        return token_ids, dict_to_cache[dict_encoded.indices.to_numpy()], text_offsets


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at unambiguous word boundaries, returning the segments and each text's segment offsets.

    A boundary is a space or newline after a visible character, or a period or comma after a letter from a to z.
    """
    data, offsets = get_bytes_and_offsets(texts)
    lead, prev, curr = data[:-2], data[1:-1], data[2:]
    # Printable ASCII, or a two-byte character from U+00C0 on: none of these is whitespace.
    visible = ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_end = visible & ((curr == ord(" ")) | (curr == ord("\n"))) | letter & (
        (curr == ord(".")) | (curr == ord(","))
    )
    boundaries = np.flatnonzero(is_end).astype(np.int32) + 2
    insert_positions = np.searchsorted(boundaries, offsets)
    boundaries = np.insert(boundaries, insert_positions, offsets)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, insert_positions + np.arange(len(offsets))


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    # Spark allocates one core per task, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    id_chunks, lengths = [np.empty(0, np.uint32)], []
    for rows in slice_by_bytes(texts, _BYTES_PER_CALL):
        batch_ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
        ]
        id_chunks.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        lengths += map(len, batch_ids)
    return to_list_array(np.concatenate(id_chunks), lengths_to_offsets(lengths))
