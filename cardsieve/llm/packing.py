"""Pack documents into training sequences with minimal padding.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of bounded size,
and a grouping genetic algorithm bin-packs each shard. It runs on several islands per shard, each a separate
Spark group. The shuffle between epochs migrates each island's best packing to the next in a ring topology.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from cardsieve.defaults import SEED
from cardsieve.errors import ConfigurationError
from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    slice_by_bytes,
    sanitize_text,
)
from cardsieve.llm.grouping_genetic import Island
from cardsieve.llm.tokenization import SLICE_BYTES, TextEncoder
from cardsieve.runtime import settings
from cardsieve.runtime.skew import find_skewed_groups, in_groups_sql
from cardsieve.runtime.workspace import staged

register_module_by_value(__name__)

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_INDIVIDUAL_SCHEMA = (
    "shard bigint, island int, lengths array<int>, bins array<int>, cost array<bigint>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm parameters for each shard of about ``shard_pieces`` pieces.

    Each of a shard's ``islands`` keeps ``population`` packings and produces ``generations`` offspring in each
    of the ``epochs``. An island stops early once its best packing provably uses the fewest sequences.
    """

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 3
    epochs: int = 3
    generations: int = 6
    seed: int = SEED


def split_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the tokens into pieces (doc_id, piece, start, length, ids).

    For a document longer than ``capacity``, the first piece holds the remainder and the rest are full. ``start``
    is the piece's token offset in the document, and ``ids`` holds its token ids as little-endian uint32. A null
    or empty text yields one piece containing only ``eos_id``. Duplicate rows and null ids are processed normally.
    """

    def tokenize_and_split(batches):
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_indices = (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(piece_counts)[doc_indices]
                )
                ends = (
                    doc_lengths[doc_indices]
                    - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
                )
                lengths = np.minimum(ends, capacity)
                byte_offsets = pa.array(
                    _ID_BYTES * lengths_to_offsets(lengths), pa.int32()
                ).buffers()[1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": pa.Array.from_buffers(
                            pa.binary(),
                            len(doc_indices),
                            [None, byte_offsets, pa.py_buffer(ids)],
                        ),
                    }
                )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row of ``pieces`` (doc_id, piece, length, ...) a ``sequence_id`` and an ``offset`` within it.

    A sequence's pieces are contiguous from offset 0. Existing columns with those two names are overwritten, and
    all others are preserved. The result is deterministic for a given seed, regardless of input partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = staged(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_no")
        )
    )
    items = rows.select(
        "row_no", "row.doc_id", "row.piece", expr("int(row.length) AS length")
    )
    n_pieces, n_valid = items.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ConfigurationError(
            f"{n_pieces - n_valid} pieces do not have a length from 1 to {capacity}"
        )

    n_shards = max(1, -(-n_pieces // evolution.shard_pieces))
    shards = staged(_build_shards(items, n_shards))
    assignments = shards.join(
        _find_best_packings(shards, n_shards, capacity, evolution), "shard"
    ).selectExpr(
        "shard", "posexplode(arrays_zip(row_nos, lengths, bins)) AS (position, item)"
    )
    sequence_window = Window.partitionBy("shard", "item.bins").orderBy(desc("position"))
    assignments = assignments.select(
        col("item.row_nos").alias("row_no"),
        (shiftleft("shard", 32) + col("item.bins")).alias("sequence_id"),
        (F.sum("item.lengths").over(sequence_window) - col("item.lengths")).alias(
            "offset"
        ),
    )
    return rows.join(assignments, "row_no").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per ``sequence_id``, with document ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, own) -> concat(so_far, own)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _build_shards(items: DataFrame, n_shards: int) -> DataFrame:
    """Return one row per shard with its piece ``lengths`` in ascending order and the matching ``row_nos``."""
    key_cols = ["doc_id", "piece"]
    hot_keys = find_skewed_groups(items, key_cols).samples
    salt = expr(
        f"if({in_groups_sql(key_cols, hot_keys)}, row_no, 0L)" if hot_keys else "0L"
    )
    shard = pmod(xxhash64(*key_cols, salt), lit(n_shards)).alias("shard")
    by_shard = items.groupBy(shard).agg(
        sort_array(collect_list(struct("length", *key_cols, "row_no"))).alias("items")
    )
    return by_shard.selectExpr(
        "shard", "items.length AS lengths", "items.row_no AS row_nos"
    )


def _find_best_packings(
    shards: DataFrame, n_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return each shard's ``bins`` assignment from the lowest-cost packing across its islands."""
    n_partitions = min(
        settings.shuffle_partitions(shards.sparkSession), n_shards * evolution.islands
    )
    individuals = shards.selectExpr(
        "shard",
        f"explode(sequence(0, {evolution.islands - 1})) AS island",
        "lengths",
        "CAST(NULL AS array<int>) AS bins",
    )
    for epoch in range(evolution.epochs):
        # Use a fixed partition count, since Spark would size tasks by their small input rather than their CPU cost.
        islands = individuals.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, evolution), _INDIVIDUAL_SCHEMA
        )
    return individuals.groupBy("shard").agg(
        F.min(struct("cost", "bins"))["bins"].alias("bins")
    )


def _make_epoch_fn(epoch: int, capacity: int, evolution: EvolutionConfig):
    """Return a function that evolves an island for one epoch. Task retries produce identical packings."""

    def evolve_island(individuals: pa.Table) -> pa.Table:
        shard_id = individuals["shard"][0].as_py()
        island_id = individuals["island"][0].as_py()
        lengths = individuals["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([evolution.seed, shard_id, island_id, epoch]),
        )
        previous = sorted(
            (bins.values.to_numpy() for bins in individuals["bins"].drop_null()),
            key=np.ndarray.tobytes,
        )
        population = previous or island.founders(evolution.population)
        population = island.evolve(
            population, evolution.population, evolution.generations
        )

        packings = [*population, population[0]]
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % evolution.islands
        ]
        offsets = np.arange(len(packings) + 1) * len(lengths)
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": to_list_array(np.tile(lengths, len(packings)), offsets),
                "bins": to_list_array(
                    np.concatenate(packings).astype(np.int32), offsets
                ),
                "cost": [list(island.cost(packing)) for packing in packings],
            }
        )

    return evolve_island
