"""Tests for readers, writers, batch append and upsert tables, and the shared workspace directory."""

from types import SimpleNamespace

import pytest

from cardsieve import schemas
from cardsieve.errors import ConfigurationError, MissingInputError
from cardsieve.runtime import workspace
from cardsieve.runtime.session import create_local_df
from cardsieve.sources import tables
from cardsieve.sources.batch_tables import AppendTable, KeyedTable
from tests.support import assert_same_rows, collect_records

KEY_VALUE_SCHEMA = "key bigint, value string"


def pairs(spark, **keys_by_value):
    return create_local_df(
        spark, [(key, value) for value, key in keys_by_value.items()], KEY_VALUE_SCHEMA
    )


def test_csv_round_trip_is_lossless_except_empty_strings_become_null(
    spark, awkward_dir, tmp_path
):
    txns_df = tables.read_table(spark, awkward_dir, "card_txns")
    tables.write_table(txns_df, f"{tmp_path}/txns", "csv")
    actual_df = tables.read_csv_or_parquet(
        spark, f"{tmp_path}/txns", schemas.CARD_TXNS_SCHEMA, multi_line=True
    )
    assert_same_rows(
        collect_records(actual_df),
        collect_records(txns_df.replace("", None)),
        rel_tol=0,
        abs_tol=0,
    )


def test_csv_schema_is_applied_by_column_name_or_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a,c\n1,2,0.5\n")
    typed_df = tables.read_csv_or_parquet(
        spark, f"{tmp_path}/a.csv", "a double, absent int, b bigint"
    )
    assert typed_df.dtypes == [("b", "bigint"), ("a", "double"), ("c", "string")]
    assert tables.read_csv_or_parquet(spark, f"{tmp_path}/a.csv").dtypes == [
        ("b", "int"),
        ("a", "int"),
        ("c", "double"),
    ]


def test_finds_first_existing_path_and_raises_on_missing_input(spark, tmp_path):
    assert tables.find_first_existing_path(
        spark, [f"{tmp_path}/absent", str(tmp_path), "/"]
    ) == str(tmp_path)
    for path in (f"{tmp_path}/absent", str(tmp_path)):
        with pytest.raises(MissingInputError):
            tables.read_csv_or_parquet(spark, path)


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ConfigurationError, match="notes.txt"):
        tables.write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_writers_do_not_overwrite_table_from_another_job(spark, tmp_path):
    path = f"{tmp_path}/theirs"
    pairs(spark, a=1).selectExpr("*", "0 AS batch").write.partitionBy("batch").parquet(
        path
    )
    writers = (
        lambda: tables.write_table(pairs(spark, b=2), path),
        lambda: tables.write_fragments(pairs(spark, b=2).select("value"), path),
        lambda: AppendTable(spark, path, KEY_VALUE_SCHEMA).append(pairs(spark, b=2), 0),
        lambda: KeyedTable(spark, path, KEY_VALUE_SCHEMA, ["key"]).upsert(
            pairs(spark, b=2), 0
        ),
    )
    for write in writers:
        with pytest.raises(ConfigurationError, match="not earlier output"):
            write()
    assert spark.read.parquet(path).collect() == [(1, "a", 0)]


def test_write_table_overwrites_previous_output_after_failed_write(spark, tmp_path):
    path = f"{tmp_path}/ours"
    tables.write_table(pairs(spark, a=1), path)
    with pytest.raises(Exception, match="stopped"):
        tables.write_table(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS key"), path
        )
    assert tables.write_table(pairs(spark, b=2), f"{path}/").collect() == [(2, "b")]


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().count() == 0
    table.append(pairs(spark, a=1), 0)
    table.append(pairs(spark, replayed=1), 0)
    uncommitted_writer = pairs(spark, lost=2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{tmp_path}/batch=1")
    assert dict(table.read().collect()) == {1: "a"}
    table.append(pairs(spark, b=2), 1)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_compaction_preserves_upserts_and_historical_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_every=2)
    snapshots = [{}]
    batches = [
        {"a": 1, "b": 2, "c": 3},
        {"d": 1},
        {"e": 2},
        {"f": 1, "g": 4},
        {"h": 4},
        {},
        {"i": 1},
    ]
    for batch_id, batch in enumerate(batches):
        assert table.next_batch_id() == batch_id
        table.upsert(pairs(spark, **batch), batch_id)
        snapshots.append(snapshots[-1] | {key: value for value, key in batch.items()})
    for batch_id, snapshot in enumerate(snapshots):
        assert sorted(table.read(before=batch_id).collect()) == sorted(snapshot.items())
    assert sorted(table.read(keys=pairs(spark, x=1, y=3).select("key")).collect()) == [
        (1, "i"),
        (3, "c"),
    ]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=0_to_3",
        "batch=4_to_5",
        "batch=6",
    }


@pytest.mark.parametrize("master", ["yarn", "local[*]"])
def test_resolve_output_dir_requires_checkpoint_dir(master):
    def make_stub_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert workspace.resolve_output_dir(
        make_stub_session({"spark.checkpoint.dir": "/shared"}), "job"
    ).startswith("/shared/")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.resolve_output_dir(make_stub_session({}), "job")
