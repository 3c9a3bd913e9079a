import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsieve.errors import ConfigurationError
from cardsieve.llm.grouping_genetic import Island
from cardsieve.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from cardsieve.llm.queries import BYTE_TOKENIZER, pack_documents
from cardsieve.llm.tokenization import TextEncoder, tokenizer_path
from cardsieve.runtime.session import create_local_df
from tests.llm.corpus import documents, random_text
from tests.support import collect_by_key, collect_records, stored

FRAGMENTS = [*"aZ1 '.,\n\té\u00a0\u2003\u0085東😀Σ\u0301", "'s", "<|endoftext|>"]
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(spark, request):
    return TextEncoder.load(spark, tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def validate_and_count_sequences(rows, capacity):
    sequences = {}
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences.setdefault(row["sequence_id"], []).append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row["length"] for row in pieces), initial=0)
        assert [row["offset"] for row in pieces] == offsets and total <= capacity
    return len(sequences)


def generate_triplet_lengths(n_bins, seed):
    """Generate triplets of lengths that exactly fill bins of capacity 1000, a packing that best-fit decreasing misses."""
    first, second = (
        np.random.default_rng(seed).integers([380, 250], [480, 270], (n_bins, 2)).T
    )
    return np.concatenate([first, second, 1000 - first - second])


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_segmented_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_packs_entire_sample_corpus_into_minimum_sequence_count(
    spark, data_dir, ids_of
):
    actual = collect_by_key(pack_documents(spark, data_dir), "doc_id", "piece")
    expected = {}
    for row in stored(data_dir, "documents"):
        ids = ids_of(row["text"])
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected[row["doc_id"], piece_index] = (
                start,
                end - start,
                zlib.crc32(ids[start:end]),
            )
    assert {
        key: (row["start"], row["length"], row["ids_crc32"])
        for key, row in actual.items()
    } == expected
    assert validate_and_count_sequences(actual.values(), 2048) == -(
        -sum(piece[1] for piece in expected.values()) // 2048
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, "twice"),
        (5, "twice"),
        (None, "x"),
    ]
    rows.append((6, random_text(30_000, 1)))
    encoder = TextEncoder.load(spark, tokenizer_path(BYTE_TOKENIZER))
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), encoder, 64),
        64,
        EvolutionConfig(shard_pieces=500),
    )
    pieces = collect_records(packed_df)
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id")
    validate_and_count_sequences(pieces, 64)
    for doc_id, text in rows:
        doc_pieces = sorted(
            (row for row in pieces if row["doc_id"] == doc_id),
            key=lambda row: row["piece"],
        )
        token_bytes = b"".join(
            sequences[row["sequence_id"]]["ids"][4 * row["offset"] :][
                : 4 * row["length"]
            ]
            for row in doc_pieces
        )
        assert token_bytes == ids_of(text).tobytes() * rows.count((doc_id, text))
    assert pack_pieces(split_into_pieces(documents(spark, []), encoder)).isEmpty()


def test_island_model_beats_best_fit_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(60, 1)
    pieces_df = create_local_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths.tolist())],
        PIECES_SCHEMA,
    )
    original, repartitioned = (
        collect_by_key(pack_pieces(df, 1000), "doc_id")
        for df in (pieces_df, pieces_df.repartition(5))
    )
    n_best_fit_bins = (
        Island(lengths, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    assert original == repartitioned
    assert validate_and_count_sequences(original.values(), 1000) <= 62 < n_best_fit_bins


def test_duplicate_rows_are_distributed_across_shards(spark, as_if_large):
    packed = collect_records(
        pack_pieces(
            create_local_df(spark, [(1, 0, 10)] * 400, PIECES_SCHEMA),
            100,
            EvolutionConfig(shard_pieces=100),
        )
    )
    assert len(packed) == 400 and len({row["sequence_id"] >> 32 for row in packed}) == 4
    assert validate_and_count_sequences(packed, 100) <= 43


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ConfigurationError):
        pack_pieces(create_local_df(spark, [(1, 0, length)], PIECES_SCHEMA), 100)


def test_offspring_are_valid_and_evolution_improves_initial_population():
    island = Island(generate_triplet_lengths(100, 2), 1000, np.random.default_rng(0))
    initial_population = island.founders(3)
    for _ in range(30):
        child = island.mutated(
            island.crossover(initial_population[0], initial_population[1])
        )
        assert (
            child.min() == 0
            and 0 < island.fills(child).min() <= island.fills(child).max() <= 1000
        )
    assert island.cost(island.evolve(initial_population, 3, 60)[0]) < min(
        map(island.cost, initial_population)
    )
