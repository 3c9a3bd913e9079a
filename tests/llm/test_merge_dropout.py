import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardsieve.llm import merge_dropout
from cardsieve.llm.queries import PIECE_MODEL, segment_documents
from cardsieve.llm.tokenization import tokenizer_path
from cardsieve.runtime.session import create_local_df
from tests.llm.corpus import documents, random_text
from tests.support import collect_by_key, stored

LONG_RUNS = ["ab" * 300, " " * 200, "=" * 65]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "  two  spaces\n\t",
    "<s> </s> <0x41>",
    "ﬁ 東京 😀 \0\U0010ffff",
    *LONG_RUNS,
]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def vocabulary():
    return merge_dropout.read_vocabulary(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model(spark):
    return merge_dropout.load_model(spark, tokenizer_path(PIECE_MODEL))


def encode_with_dropout(vocabulary, texts, dropout):
    return merge_dropout.encode_texts(
        vocabulary, texts, np.arange(len(texts)) << 33, dropout
    )


def test_zero_dropout_matches_sentencepiece(vocabulary, processor, tiny_data_dir):
    texts = [
        row["text"] for row in stored(tiny_data_dir, "documents")
    ] + EDGE_CASE_TEXTS
    assert encode_with_dropout(vocabulary, texts, 0).to_pylist() == processor.encode(
        texts
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab ▁", max_size=200), min_size=1), st.floats(0, 1))
def test_encode_decode_round_trip(vocabulary, processor, texts, dropout):
    ids = encode_with_dropout(vocabulary, texts, dropout)
    assert [
        text_bytes.decode()
        for text_bytes in merge_dropout.decode_ids(vocabulary, ids).to_pylist()
    ] == texts
    assert [processor.decode(token_ids) for token_ids in ids.to_pylist()] == texts


def test_matrix_windowed_and_heap_encoding_drop_same_merges(vocabulary, monkeypatch):
    texts = [random_text(100, 1), "internationalisation " * 20, *EDGE_CASE_TEXTS]
    expected = encode_with_dropout(vocabulary, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_WINDOW_CHARS", 50)
    assert encode_with_dropout(vocabulary, texts, 0.3) == expected
    monkeypatch.setattr(merge_dropout, "_MATRIX_WIDTHS", (1,))
    assert encode_with_dropout(vocabulary, texts, 0.3) == expected


def test_fraction_of_skipped_merges_matches_dropout_rate(vocabulary):
    # Each word has exactly one merge: the leading space with the letter.
    lengths = [
        len(encode_with_dropout(vocabulary, ["a" + " a" * 9999], rate)[0])
        for rate in (0, 0.1, 0.5, 1)
    ]
    assert lengths == pytest.approx([10_000, 11_000, 15_000, 20_000], abs=150)


def test_encoding_depends_on_seed_but_not_partitioning(spark, model):
    text = random_text(80, 2)
    rows = [
        *enumerate([text, text, None, random_text(150_000, 3), *EDGE_CASE_TEXTS]),
        (0, text),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    baseline, repartitioned, reseeded = (
        sorted(
            merge_dropout.encode(df, model, seed=seed).collect(),
            key=lambda row: str(row.doc_id),
        )
        for df, seed in ((docs, 1), (docs.repartition(3), 1), (docs, 2))
    )
    assert baseline == repartitioned and all(row.lossless for row in baseline)
    assert baseline[0].ids == baseline[1].ids and baseline[0].ids not in (
        baseline[2].ids,
        reseeded[0].ids,
    )
    decoded = merge_dropout.decode(merge_dropout.encode(docs, model), model).collect()
    assert sorted(map(tuple, decoded), key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )
    assert merge_dropout.decode(
        merge_dropout.encode(docs.limit(0), model), model
    ).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark, model, processor):
    word_id = processor.piece_to_id("▁word")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    rows = enumerate(
        [
            None,
            [],
            [1, word_id, word_id, 2],
            [word_id, None, -5, 99_999],
            [invalid_byte_id],
        ]
    )
    decoded_df = merge_dropout.decode(
        create_local_df(spark, rows, "doc_id bigint, ids array<int>").coalesce(1), model
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        "word word",
        "word ⁇  ⁇  ⁇ ",
        "\ufffd",
    ]


def test_dropout_on_sample_corpus_is_lossless_and_increases_token_count(
    spark, tiny_data_dir, processor
):
    actual = collect_by_key(segment_documents(spark, tiny_data_dir), "doc_id")
    texts = {row["doc_id"]: row["text"] for row in stored(tiny_data_dir, "documents")}
    assert {
        doc_id: processor.decode(row["ids"]) for doc_id, row in actual.items()
    } == texts
    assert sum(row["n_pieces"] for row in actual.values()) > 1.05 * sum(
        map(len, processor.encode(list(texts.values())))
    )
