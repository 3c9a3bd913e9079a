"""The insults and their obfuscated variants in this module are synthetic test data."""

import zlib

import pytest

from cardsieve.llm.queries import score_toxicity
from cardsieve.llm.toxicity import Lexicon, Matcher, drop_toxic, learn_lexicon, toxicity
from cardsieve.runtime.session import create_local_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, random_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    stored,
    write_rows,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "loser*": 0.5, "trash": 0.25, "ass": 1.0, "idiot child": 2.0}
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "n_matches"),
    [
        ("You IDIOT!", 1),
        ("idiot idiot,idiot", 3),
        ("1d10t", 1),
        ("1osers", 1),
        ("іdіоt", 1),
        ("ｉｄｉｏｔ and 𝐢𝐝𝐢𝐨𝐭", 2),
        ("id\u200biot", 1),
        ("tr@$h", 1),
        ("idiot$$$ @loser", 2),
        ("idiotic class of closers", 0),
        ("room 455", 0),
        ("the Trash \n can is trash", 1),
        ("tr4sh b4gs", 0),
        ("", 0),
    ],
)
def test_counts_lexicon_matches(text, n_matches):
    assert Matcher(LEXICON).verdict(text)[2] == n_matches


def test_score_uses_highest_weight_match_and_normalizes_by_length():
    density = 2.5 / 2
    expected = (pytest.approx(density / (density + LEXICON.midpoint)), 2.5, 2, 100)
    assert (
        Matcher(LEXICON).verdict(f"idiot child loser {random_text(97, 1)}") == expected
    )


def test_scores_and_filters_edge_case_rows(spark):
    long_text = f"{random_text(200_000, 2)} idiot"
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "idiot"),
            (3, "idiot"),
            (None, "fine"),
            (4, "fine"),
            (5, long_text),
        ],
    )
    scores = dict(docs_df.select("doc_id", toxicity(LEXICON)["score"]).collect())
    assert scores[1] == scores[2] == 0 < scores[5] < 0.5 < scores[3] < 1
    assert_same_rows(
        collect_records(drop_toxic(docs_df, LEXICON)),
        collect_records(docs_df.where("NOT doc_id <=> 3")),
    )
    assert drop_toxic(docs_df.limit(0), LEXICON).isEmpty()


def test_lexicon_excludes_benign_words_from_duplicate_toxic_documents(spark):
    rows = [(i, random_text(30, i), 0) for i in range(100)]
    rows += [
        (100 + i, f"{random_text(30, i)} zorgl{'aeiou'[i % 5]} blarg", 1)
        for i in range(30)
    ]
    rows += [(200 + i, "petunia zorgla blarg", 1) for i in range(10)]
    labels_df = create_local_df(
        spark,
        [*((doc_id, toxic) for doc_id, _, toxic in rows), (1, None), (2, 7), (None, 1)],
        LABELS_SCHEMA,
    )
    matcher = Matcher(
        learn_lexicon(documents(spark, [row[:2] for row in rows]), labels_df)
    )
    assert matcher.verdict("petunia blarney")[0] == 0
    assert matcher.verdict(f"{random_text(30, 500)} zorglx")[0] > 0.5


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_drops_no_documents_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [(1, "idiot"), (2, None)])
    assert (
        drop_toxic(
            docs_df,
            learn_lexicon(docs_df, create_local_df(spark, labels, LABELS_SCHEMA)),
        ).count()
        == 2
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    predictions = collect_by_key(score_toxicity(spark, data_dir), "doc_id")
    labels = stored(data_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out_labels = [row for row in labels if predictions[row["doc_id"]]["held_out"]]
    for toxic, min_recall in ((0, 0.98), (1, 0.85)):
        is_correct = [
            predictions[row["doc_id"]]["predicted"] == toxic
            for row in held_out_labels
            if row["toxic"] == toxic
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0

    for row in held_out_labels:
        row["toxic"] = 1 - row["toxic"]
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    write_rows(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, stored(data_dir, "documents")
    )
    assert collect_by_key(score_toxicity(spark, str(tmp_path)), "doc_id") == predictions
