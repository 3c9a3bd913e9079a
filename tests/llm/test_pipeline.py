"""All credentials in this module are fake test data."""

import re

import corpus_pipeline
from cardsieve.runtime.workspace import staged
from cardsieve.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    find_near_duplicate_groups,
    with_conflicting_columns,
)
from tests.support import collect_records, stored


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    labels = {row["doc_id"]: row["toxic"] for row in stored(data_dir, "labels")}
    texts = {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
    non_toxic_text = " ".join(
        texts[doc_id] for doc_id, toxic in labels.items() if not toxic
    )
    edge_case_rows = [
        (5001, None),
        (5002, ""),
        (5003, "Текст на незнакомом языке"),
        (5004, non_toxic_text),
        (5004, non_toxic_text),
    ]
    edge_case_rows += [(None, "This is the token = madeUpForTheTest and that is it")]
    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents")).union(
        documents(spark, edge_case_rows)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = staged(stage(spark, docs_df, data_dir))
        stage_outputs.append(collect_records(docs_df))
    assert all(
        tuple(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in stage_outputs[:-1]
    )
    non_toxic, language_filtered, deduplicated, redacted = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs[:-1]
    )

    assert sum(
        (doc_id in non_toxic) != bool(toxic) for doc_id, toxic in labels.items()
    ) >= 0.98 * len(labels)
    assert set(non_toxic) - set(language_filtered) == {5001, 5002, 5003}
    groups = find_near_duplicate_groups(
        {
            doc_id: text
            for doc_id, text in language_filtered.items()
            if doc_id is not None
        },
        5,
    )
    assert set(deduplicated) == {None, *groups.values()} and len(
        stage_outputs[2]
    ) == len(deduplicated) < len(language_filtered)

    assert (
        redacted.keys() == deduplicated.keys()
        and redacted[None] == "This is the token = <REDACTED> and that is it"
    )
    assert not any(
        re.search("AKIA[A-Z0-9]{14}|[0-9a-f]{16}", text) for text in redacted.values()
    )
    assert all(
        text == deduplicated[doc_id] or "<REDACTED>" in text
        for doc_id, text in redacted.items()
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[3])
    assert {row["doc_id"] for row in stage_outputs[4]} == set(redacted)


def test_empty_corpus_returns_no_rows(spark, data_dir, tmp_path):
    for table_name in ("documents", "labels"):
        read_table(spark, data_dir, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
