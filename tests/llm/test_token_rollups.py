import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from cardsieve.errors import ConfigurationError
from cardsieve.llm.queries import BYTE_TOKENIZER
from cardsieve.llm.token_rollups import TokenRollup, count_tokens, to_signed_deltas
from cardsieve.llm.tokenization import TextEncoder, tokenizer_path
from cardsieve.runtime import files
from cardsieve.runtime.session import create_local_df
from tests.llm.corpus import documents, random_text
from tests.support import write_rows

COUNTS_SCHEMA = "change string, source string, lang string, tokenizer_version string, n_docs long, n_tokens long, n_bytes long"


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


def make_deltas(spark, *changes):
    rows = [
        (change, source, None, version, 1, n_tokens, 4 * n_tokens)
        for change, source, version, n_tokens in changes
    ]
    return to_signed_deltas(create_local_df(spark, rows, COUNTS_SCHEMA))


def totals(rollup, batch_id=None):
    rows = rollup.totals(batch_id).collect()
    return {
        (row.source, row.tokenizer_version): (row.n_docs, row.n_tokens) for row in rows
    }


def test_counts_tokens_and_bytes_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Grüße  aus\nKöln"),
        (3, "Grüße  aus\nKöln"),
        (None, "x"),
        (4, random_text(100_000, 1)),
    ]
    path = tokenizer_path(BYTE_TOKENIZER)
    encoder = TextEncoder.load(spark, path)
    reference_tokenizer = Tokenizer.from_file(path)
    actual = (
        count_tokens(documents(spark, rows), encoder)
        .select("doc_id", "n_tokens", "n_bytes")
        .collect()
    )
    assert actual == [
        (
            doc_id,
            len(reference_tokenizer.encode(text or "")),
            len((text or "").encode()),
        )
        for doc_id, text in rows
    ]
    assert count_tokens(documents(spark, []), encoder).isEmpty()


def test_applies_inserts_deletes_and_updates_idempotently(spark, rollup):
    assert totals(rollup) == {}
    batches = [
        [
            *[("insert", "web", "v1", 10)] * 2,
            ("insert", "web", "v2", 7),
            ("insert", None, "v1", 3),
        ],
        [
            ("delete", "web", "v2", 7),
            ("revise_from", "web", "v1", 10),
            ("revise_to", "web", "v1", 4),
        ],
        [],
        [("revise_from", None, "v1", 3), ("revise_to", "books", "v1", 0)],
    ]
    assert all(
        rollup.commit(make_deltas(spark, *changes), batch_id)
        for batch_id, changes in enumerate(batches)
    )
    assert totals(rollup, 0) == {
        ("web", "v1"): (2, 20),
        ("web", "v2"): (1, 7),
        (None, "v1"): (1, 3),
    }
    assert totals(rollup) == {("web", "v1"): (2, 14), ("books", "v1"): (1, 0)}

    assert not any(
        rollup.commit(make_deltas(spark, *changes), batch_id)
        for batch_id, changes in enumerate(batches)
    )
    assert rollup.latest_batch() == 3 and totals(rollup)["web", "v1"] == (2, 14)
    with pytest.raises(ConfigurationError):
        rollup.commit(make_deltas(spark), 5)


def test_retry_after_partial_commit_applies_batch_exactly_once(
    spark, rollup, monkeypatch
):
    def fail_mid_write(spark, path, document):
        files.write_text(spark, path, '{"totals": "tot')
        raise OSError("stopped")

    batch_df = make_deltas(spark, ("insert", "web", "v1", 5))
    rollup.commit(batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_document", fail_mid_write)
        rollup.commit(batch_df, 1)
    assert totals(rollup) == {("web", "v1"): (1, 5)}
    assert rollup.commit(batch_df, 1) and totals(rollup) == {("web", "v1"): (2, 10)}


@pytest.mark.parametrize("change", ["upsert", None])
def test_rejects_unknown_change_type(spark, change):
    with pytest.raises(PySparkException, match="Unknown kind of change"):
        make_deltas(spark, (change, "web", "v1", 1)).collect()


def test_stream_commits_each_micro_batch(spark, rollup, tmp_path):
    for batch_id in range(2):
        write_rows(
            tmp_path / f"feed/{batch_id}.parquet",
            COUNTS_SCHEMA,
            [{"change": "insert", "n_docs": 1, "n_tokens": 6}],
        )
        writer = to_signed_deltas(
            spark.readStream.schema(COUNTS_SCHEMA).parquet(str(tmp_path / "feed"))
        ).writeStream
        writer = writer.foreachBatch(rollup.commit).option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert totals(rollup) == {(None, None): (2, 12)}
