"""All credentials in this module are fake test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.errors import ConfigurationError
from cardsieve.llm import trigrams
from cardsieve.llm.queries import scan_secrets
from cardsieve.llm.secret_scan import DEFAULT_RULES, Rule, find_secrets, redact_secrets
from cardsieve.llm.trigrams import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, random_text
from tests.support import collect_by_key, get_physical_plan, stored, write_rows

BASE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
HEX = "0123456789abcdef"
SAMPLE_SECRETS = {
    "bearer": "Authorization: Bearer " + "x" * 24,
    "github": "ghp_" + "x" * 36,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xx",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 24,
    "url_password": "db://user:xxxxxx@db.example",
}


def find_base_spans(text, whole_match=False):
    spans = [
        (match.start(0 if whole_match else group), rule_index, kind, match.end(group))
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def generate_random_texts(count):
    parts = [
        "ToKen",
        "secret",
        "ſecret",
        "api_key",
        "APIKEY",
        "passwd",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
    ]
    parts += ["😀", "é", "AKIA", "akia", "ABCDEFG", HEX, HEX[:9], "value/+.", "İ"]
    rng = random.Random(1)
    return ["".join(rng.choices(parts, k=60)) for _ in range(count)]


def matches_query(text, query):
    if isinstance(query, str):
        return query.encode() in text.encode(errors="replace").lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


def test_base_spans_match_reference_regex_scan(
    spark, tiny_data_dir, tmp_path, as_if_large
):
    texts = [
        row["text"] for row in stored(tiny_data_dir, "documents")
    ] + generate_random_texts(300)
    texts += [
        None,
        "",
        HEX,
        "token=secret: abcdefghijklmn",
        f"{HEX} é " * 30_000,
        f"{random_text(200_000, 1)} token={HEX}",
    ]
    rows = [{"doc_id": 7 * i - 9, "text": text} for i, text in enumerate(texts)]
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    result_df = scan_secrets(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    expected = [find_base_spans(text, whole_match=True) for text in texts]
    for (_, row), spans in zip(
        sorted(collect_by_key(result_df, "doc_id").items()), expected, strict=True
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (row["spans"], row["base_sha256"]) == (
            serialized_spans,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in BASE_RULES] == [
            sum(span[0] == kind for span in spans) for kind in BASE_RULES
        ]


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    text = f"😀 Token = '{HEX}' {SAMPLE_SECRETS['url_password']}"
    write_rows(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [{"doc_id": 1, "text": text}]
    )
    row = scan_secrets(spark, str(tmp_path)).first()
    assert row.spans == "assign:2:27,hex:11:27,url_password:39:45"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest()
    redacted_df = redact_secrets(documents(spark, [(1, text)]), placeholder="#")
    assert redacted_df.first().text == "😀 Token = '#' db://user:#@db.example"


def test_detects_known_secret_formats_with_and_without_prebuilt_index(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, f"é {text} é")
            for doc_id, text in enumerate(SAMPLE_SECRETS.values())
        ],
    )
    for index in (None, trigrams.build_index(docs_df)):
        actual = sorted(find_secrets(docs_df, index=index).collect())
        assert [[span.kind for span in spans] for _, spans in actual] == [
            [kind] for kind in SAMPLE_SECRETS
        ]


def test_only_candidates_are_verified_unless_rule_has_no_trigrams(spark):
    docs_df = documents(
        spark,
        [(1, f"token={HEX}"), (2, f"token={HEX}"), (3, "tok oke"), (4, "ken oke TOK")],
    )
    index = trigrams.build_index(docs_df.where("doc_id != 2"))
    assert sorted(
        trigrams.search_index(
            index, [MATCH_ALL, build_trigram_query("token")]
        ).collect()
    ) == [(1, [1]), (4, [1])]
    actual = dict(
        find_secrets(docs_df, index=index).selectExpr("doc_id", "spans.kind").collect()
    )
    assert actual == {1: ["assign", "hex"], 2: ["hex"], 3: [], 4: []}
    assert (
        find_secrets(docs_df, [Rule("digits", "[0-9]+x?")])
        .where("size(spans) = 1")
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(frozenset({"aki", "kia"}))),
        ("ab[cd]", AnyOf(frozenset({"abc", "abd"}))),
        ("abc.*(xyz)+", AllOf(frozenset({"abc", "xyz"}))),
        ("(abc)?de", MATCH_ALL),
        ("abc|.", MATCH_ALL),
        ("[^a]bc", MATCH_ALL),
        ("[0-9a-f]{16,}", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in DEFAULT_RULES[:6]),
        "a(bc|d*e){2,5}f?gh",
        "(ab)+é(c|)xyz",
    ],
)
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_every_regex_match_satisfies_its_trigram_query(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
        build_trigram_query(pattern),
    )


def test_redaction_covers_exactly_the_secret_spans(spark):
    def reference_redact(text):
        redacted_positions = {
            position
            for _, start, end in find_base_spans(text)
            for position in range(start, end)
        }
        return text and re.sub(
            "#+",
            "#",
            "".join(
                "#" if i in redacted_positions else char for i, char in enumerate(text)
            ),
        )

    texts = [
        *generate_random_texts(100),
        " ".join(generate_random_texts(300)),
        None,
        "",
        HEX,
        "x" * 1008 + HEX,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, f"token: {'x' * 12}")]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, placeholder="#")
    assert redacted_df.columns == docs_df.columns
    actual = [
        (doc_id, text and re.sub("#+", "#", text))
        for doc_id, text in redacted_df.select("doc_id", "text").collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, reference_redact(text)) for doc_id, text in rows), key=repr
    )


def test_accepts_empty_input_and_rejects_rule_matching_empty_string(spark):
    assert redact_secrets(documents(spark, [])).isEmpty()
    with pytest.raises(ConfigurationError):
        Rule("nothing", "a*")
