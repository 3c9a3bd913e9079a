import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardsieve.llm import minhash, shingles
from cardsieve.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from cardsieve.llm.queries import deduplicate_documents
from tests.llm.corpus import (
    documents,
    find_near_duplicate_groups,
    random_text,
    shingle_set,
)
from tests.support import collect_by_key, stored


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def assert_matches_brute_force(result_df, texts, shingle_size):
    expected = find_near_duplicate_groups(texts, shingle_size)
    rows = collect_by_key(result_df, "doc_id")
    assert {
        doc_id: (row["n_shingles"], row["component_id"], row["kept"])
        for doc_id, row in rows.items()
    } == {
        doc_id: (
            len(shingle_set(text, shingle_size)),
            expected[doc_id],
            expected[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    }


def test_sample_corpus_matches_brute_force(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
    assert_matches_brute_force(deduplicate_documents(spark, data_dir), texts, 4)


def test_small_tiles_handle_loose_clusters_and_shared_passages(spark, as_if_large):
    """Few of these documents are similar to their bucket leaders, so tiled comparison must find their matches."""
    rng = random.Random(2)
    base_text = random_text(150, 1)
    passage = random_text(120, 2)
    texts = [apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(50)]
    passage_texts = [f"{passage} {random_text(25, 10 + i)}" for i in range(25)]
    texts += (
        passage_texts
        + [f"{text} and more" for text in passage_texts[10:]]
        + [passage_texts[3]] * 40
    )
    texts = dict(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, texts.items()), MinHashConfig(block_members=12)
    )
    assert_matches_brute_force(result_df, texts, 5)


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    passage = random_text(200, 1)
    words = random_text(100, 2).split()
    texts = [f"{passage} {random_text(70, 10 + i)}" for i in range(400)]
    texts += [
        f"{texts[7]} again",
        passage,
        *(f"{passage} {' '.join(words[:size])}" for size in (49, 100)),
    ]
    texts = dict(enumerate(texts))
    captured_dfs = []
    original_proposals = minhash._proposals
    monkeypatch.setattr(
        minhash,
        "_proposals",
        lambda df, *args: captured_dfs.append(df) or original_proposals(df, *args),
    )
    assert_matches_brute_force(
        find_near_duplicates(
            documents(spark, texts.items()), MinHashConfig(block_members=12)
        ),
        texts,
        5,
    )
    assert captured_dfs[0].where("outer_blocks > 1").isEmpty()


def test_handles_threshold_boundary_edge_case_texts_and_differing_suffixes(spark):
    words = random_text(104, 3).split()
    long_text = random_text(60_000, 4)
    texts = {
        1: " ".join(words),
        2: " ".join(words[:84]),
        3: " ".join(words[21:]),
        4: None,
        5: "",
        6: " \t\r\n",
        7: "Two WORDS",
        8: "\x0btwo\x0c\n words ",
        9: "words two",
        10: "two\u00a0words",
        11: "É",
        12: "é",
        13: long_text,
        14: f"{long_text} end",
        15: f"{long_text} {random_text(20_000, 5)}",
    }
    result_df = find_near_duplicates(
        documents(spark, [*texts.items(), (7, "Two WORDS"), (None, "two words")])
    )
    assert_matches_brute_force(result_df, texts, 5)
    assert {row.doc_id for row in result_df.where("NOT kept").collect()} == {2, 8, 14}


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = random_text(50, 6)
    docs_df = documents(
        spark,
        [
            (5, text),
            (3, text.upper()),
            (3, text.upper()),
            (4, None),
            (6, ""),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(map(repr, deduplicated_df.collect())) == sorted(
        map(repr, docs_df.where("NOT doc_id <=> 5").distinct().collect())
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_default_config_uses_few_minhashes_with_low_false_negative_rate():
    config = MinHashConfig()
    assert config.collections * config.hashes_per_collection == 54
    assert config.miss_probability(0.8) < 1e-4
    assert config.miss_probability(0.2) > 0.99


def test_minhash_collision_rate_estimates_jaccard_similarity():
    words = random_text(1004, 7).split()
    a, b = shingles.shingle_sets(pa.array([" ".join(words), " ".join(words[:804])]), 5)
    multipliers = (
        np.random.default_rng(0).integers(1 << 64, size=4000, dtype=np.uint64) | 1
    )
    collisions = shingles.minhashes(a, multipliers) == shingles.minhashes(
        b, multipliers
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.02)


@given(*[st.sets(st.integers(0, 2000), min_size=1, max_size=200)] * 2)
def test_sketch_distance_is_lower_bound_on_symmetric_difference(a, b):
    sketches = [
        shingles.parity_sketch(np.array(sorted(values), np.uint64)).tobytes()
        for values in (a, b)
    ]
    assert shingles.Sketches(sketches).differences(0, np.array([1]))[0] <= len(a ^ b)
