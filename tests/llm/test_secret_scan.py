"""Test the automaton and secret scanner against Python's `re` module. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from lariat.llm import queries
from lariat.llm.automaton import Automaton
from lariat.llm.secret_scan import BASE_RULES, SecretRule, redact_secrets, with_secrets
from lariat.workspace import create_small_dataframe
from tests.support import collect_as_dict

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def find_reference_spans(text: str | None, whole_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def create_documents_df(spark, texts: list):
    return create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    # These credentials are synthetic test data.
    texts = [f'é Token = "{"ab" * 12}"', "password: short"]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spans_by_doc = collect_as_dict(
        queries.secret_findings(spark, str(tmp_path)), "doc_id", "spans"
    )
    assert spans_by_doc == {0: "assign:2:35,hex:11:35", 1: ""}


def test_dense_overlapping_and_very_long_matches(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        *"=: '\"",
        "AKIA",
        "ABCDEFG1",
        "0a1b2c3d",
        "é",
        "\n",
    ]
    texts = [
        "".join(
            rng.choices(fragments, [3, 1, 1, 1, 4, 1, 2, 1, 1, 2, 5, 9, 1, 1], k=200)
        )
        for _ in range(300)
    ]
    texts += [
        "token" + " " * 5000 + "=" + "x" * 3000,
        "f" * 100_000,
        "token=",
        "abcdefgh",
        "a" * 23,
        "a" * 23,
    ]
    secrets_by_doc = collect_as_dict(
        with_secrets(create_documents_df(spark, texts), BASE_RULES), "doc_id", "secrets"
    )
    assert [
        list(map(tuple, secrets_by_doc[doc_id])) for doc_id in range(len(texts))
    ] == [find_reference_spans(text) for text in texts]


def test_extended_rules_detect_and_redact_all_secrets(spark):
    key_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        "see ghp_" + "Zx9" * 12 + " here": ("see [SECRET] here", ["service_key"]),
        "eyJtYWRl.eyJ1cA.c2ln": ("[SECRET]", ["web_token"]),
        "Authorization: Bearer "
        + "Qq" * 10: ("Authorization: Bearer [SECRET]", ["authorization"]),
        "db://user:pässword@host/x": ("db://[SECRET]host/x", ["url_login"]),
        f"é\n{key_block}\nend": ("é\n[SECRET]\nend", ["private_key"]),
        f"🙂 token = 'x{'ab' * 20}' and {'0' * 24}": (
            "🙂 token = '[SECRET]' and [SECRET]",
            ["assign", "hex", "hex"],
        ),
        "a token of thanks: see http://a.org:80/x": (
            "a token of thanks: see http://a.org:80/x",
            [],
        ),
        "": ("", []),
        None: (None, []),
    }
    docs_df = create_documents_df(spark, list(cases))
    redacted = collect_as_dict(redact_secrets(docs_df), "doc_id", "text")
    secrets_by_doc = collect_as_dict(with_secrets(docs_df), "doc_id", "secrets")
    assert [
        (redacted[doc_id], [span.kind for span in secrets_by_doc[doc_id]])
        for doc_id in range(len(cases))
    ] == list(cases.values())
    assert with_secrets(redact_secrets(docs_df)).where("size(secrets) > 0").isEmpty()


def test_automaton_finds_all_match_end_positions_in_one_pass():
    patterns = [r"a(b|cd)*e?", r"(?i)B{2,3}", r"[^a\n]\d+.", r"(ab?){2}", r"\s[^b]*e"]
    data = (
        "".join(random.Random(1).choices("abcdeB1 \n", k=700)).encode()
        + b" "
        + b"c" * 600
        + b"e"
    )
    automaton = Automaton.compile(patterns)
    accepted = automaton.accepts[automaton.states(np.frombuffer(data, np.uint8))]
    for pattern_index, pattern in enumerate(patterns):
        suffix_regex = re.compile(pattern.encode() + rb"\Z")
        assert accepted[:, pattern_index].tolist() == [
            bool(suffix_regex.search(data, 0, end + 1)) for end in range(len(data))
        ]


def test_automata_are_minimal():
    assert len(Automaton.compile(["abb"]).transitions) == 4
    assert len(Automaton.compile(["(a|aa|aaa)+"], anchored=True).transitions) == 3


@pytest.mark.parametrize("pattern", [r"^a", r"a(?=b)", r"(a)\2", r"a+?", r"a*"])
def test_rejects_unsupported_patterns(spark, pattern):
    with pytest.raises((ValueError, re.error)):
        with_secrets(create_documents_df(spark, ["a"]), (SecretRule("bad", pattern),))
