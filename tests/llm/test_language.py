"""Tests for language identification. All pages and URLs are synthetic."""

import re

import pytest

from cardsieve.llm import language, queries
from cardsieve.runtime.session import create_local_df
from cardsieve.sources.tables import read_table
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_by_key, stored

EVIDENCE_SCHEMA = "key string, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return language.train_language_model(
        read_table(spark, data_dir, "documents").where("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def samples(data_dir):
    """Return one held-out text per language."""
    held_out_rows = [row for row in stored(data_dir, "documents") if row["doc_id"] % 2]
    return {row["lang"]: row["text"] for row in held_out_rows if row["n_chars"] > 900}


def test_held_out_accuracy(spark, data_dir, model):
    held_out_df = read_table(spark, data_dir, "documents").where("doc_id % 2 = 1")
    predictions_df = language.identify_languages(
        held_out_df.selectExpr("lang AS key", "text", "NULL declared", "source host"),
        model,
    )
    assert predictions_df.selectExpr("avg(int(key = language))").first()[0] >= 0.99


def test_each_evidence_source_resolves_uninformative_text(
    spark, model, samples, as_if_large
):
    rows = [(f"de{i}", samples["de"], None, "news.blatt.example") for i in range(40)]
    rows += [(f"es{i}", samples["es"], None, "es.blatt.example") for i in range(15)]
    rows += [(f"en{i}", samples["en"], None, f"site{i}.test") for i in range(70)]
    rows += [(f"fr{i}", samples["fr"], None, f"site{i}.invalid") for i in range(20)]
    cases = {
        "host": ("42", None, "es.blatt.example", "es"),
        "domain": ("42", None, "shop.blatt.example", "de"),
        "counted suffix": ("42", None, "other.invalid", "fr"),
        "country suffix": ("42", None, "example.fr", "fr"),
        "markup": ("42", "ES-mx", "other.example.org", "es"),
        "corpus": (None, "klingon", None, "en"),
        "text against all": (samples["fr"], "de", "news.blatt.example", "fr"),
        "other script": (
            "Это предложение написано на другом языке, которого модель не знает.",
            None,
            "a.test",
            "und",
        ),
    }
    rows += [(name, *case[:3]) for name, case in cases.items()]
    actual = collect_by_key(
        language.identify_languages(
            create_local_df(spark, rows, EVIDENCE_SCHEMA), model
        ),
        "key",
    )
    assert {name: actual[name]["language"] for name in cases} == {
        name: case[3] for name, case in cases.items()
    }


def test_prior_uses_hierarchical_smoothing(spark, model, samples):
    rows = [
        ("blank", "", None, "a.one.test"),
        ("host", samples["de"], None, "a.one.test"),
    ]
    rows += [
        ("domain", samples["de"], None, "b.one.test"),
        ("suffix", samples["en"], None, "two.test"),
    ]
    actual = collect_by_key(
        language.identify_languages(
            create_local_df(spark, rows, EVIDENCE_SCHEMA), model
        ),
        "key",
    )
    corpus_prior = (2 + 1) / (3 + 5)
    assert actual["blank"]["confidence"] == pytest.approx(
        (1 + 5 * (1 + 5 * (0 + 5 * corpus_prior) / 6) / 6) / 6
    )


def test_extracts_text_declared_language_and_host_from_page(spark):
    rows = [
        (
            "HTTPS://me@Blog.Example.co.uk.:8080/a",
            "<HTML xml:lang='de-AT'><script>a<b</script>Tag&amp;<!-- x -->",
        ),
        (
            "no address",
            '<meta content="fr" http-equiv="Content-Language"><p>Jour<style>p',
        ),
        (None, None),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, "url string, html string")
    )
    actual = [
        (text.strip(), *rest)
        for text, *rest in pages.select(*language.extract_page_evidence()).collect()
    ]
    assert actual == [
        ("Tag", "de", "blog.example.co.uk"),
        ("Jour", "fr", ""),
        ("", None, ""),
    ]


def test_filter_handles_edge_case_rows(spark, model, samples):
    rows = [
        (1, samples["en"]),
        (1, samples["en"]),
        (None, samples["de"]),
        (2, "7 " * 2_000_000 + samples["fr"]),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (3, None),
            (4, ""),
            (None, "12345"),
            (5, "这是一段没有学过的文字，模型不认识它。"),
        ],
    )
    assert sorted(
        map(repr, language.filter_by_language(docs, model).collect())
    ) == sorted(map(repr, docs.head(4)))
    assert [
        row.doc_id
        for row in language.filter_by_language(docs, model, wanted=["fr"]).collect()
    ] == [2]


def test_filter_handles_empty_input_and_empty_training_set(spark, model):
    assert language.filter_by_language(documents(spark, []), model).isEmpty()
    untrained_model = language.train_language_model(documents(spark, []))
    assert (
        language.filter_by_language(
            documents(spark, [(1, "words"), (2, "")]), untrained_model
        ).count()
        == 1
    )


def test_identifies_languages_of_sample_pages_and_documents(spark, tiny_data_dir):
    expected = {
        (row["doc_id"], None): row["lang"] for row in stored(tiny_data_dir, "documents")
    }
    for row in stored(tiny_data_dir, "pages"):
        expected[None, row["page_id"]] = re.search('lang="(..)', row["html"])[1]
    actual = collect_by_key(
        queries.identify_languages(spark, tiny_data_dir), "doc_id", "page_id"
    )
    assert actual.keys() == expected.keys()
    assert sum(
        actual[key]["language"] == lang for key, lang in expected.items()
    ) >= 0.98 * len(expected)
