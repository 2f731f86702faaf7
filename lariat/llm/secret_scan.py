"""Find and redact credentials with one deterministic finite automaton (DFA) that runs all rules in a single pass.

That pass finds the end offsets of each rule's matches. For the few texts that match, per-rule automata then
locate the start offsets and the secrets, so no backtracking is needed.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.llm.automaton import SEPARATOR, Automaton
from lariat.llm.texts import as_bytes, map_chunks, starts_character, text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches the `context` pattern followed by the `secret` pattern.

    Only the secret is reported, unless `whole_match` is set.
    A rule's matches are leftmost-longest and non-overlapping. A match whose secret has fewer than
    `min_length` characters is discarded, but still consumes its input.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "service_key",
        r"(gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+",
        24,
    ),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule(
        "authorization", r"[A-Za-z0-9+/_.=-]+", 16, r"Authorization: (Bearer|Basic) "
    ),
    SecretRule("url_login", r"[^\s/:@]+:[^\s/@]+@", context="://"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\\s]+-----END [A-Z ]*KEY-----",
    ),
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def secret_spans(text: str | Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Return all secrets in a text as structs of `kind`, `start` and `end`, sorted by start and then rule order.

    Offsets are zero-based code point indices, and the end is exclusive. Spans from different rules may overlap.
    A null or empty text yields an empty array.
    """
    scanner = _get_scanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        encoded = as_bytes(texts)
        spans_by_row = [[] for _ in encoded]
        for row, matches in scanner.scan(encoded).items():
            char_offsets = (
                np.cumsum(
                    starts_character(np.frombuffer(encoded[row] + b" ", np.uint8))
                )
                - 1
            )
            spans_by_row[row] = [
                (rules[rule_idx].kind, char_offsets[start], char_offsets[end])
                for start, rule_idx, end in matches
            ]
        return pa.array(spans_by_row, _SPANS_TYPE)

    return map_chunks(
        text_or_empty(text),
        scan_batch,
        "array<struct<kind: string, start: long, end: long>>",
    )


def with_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add `secrets`, the `secret_spans` of each `text`, in one pass without a shuffle."""
    return docs.withColumn("secrets", secret_spans("text", rules))


def redact_secrets(
    docs: DataFrame,
    rules: tuple[SecretRule, ...] = RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in `text` with a placeholder, merging overlapping or adjacent spans.

    No rows are dropped. Null texts and texts without secrets are unchanged.
    """
    scanner = _get_scanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        encoded = as_bytes(texts)
        redacted = [None] * len(encoded)
        for row, matches in scanner.scan(encoded).items():
            redacted[row] = (
                placeholder.encode()
                .join(_split_around_secrets(encoded[row], matches))
                .decode(errors="replace")
            )
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text",
        F.coalesce(map_chunks(text_or_empty("text"), redact_batch, "string"), "text"),
    )


class _SecretMatch(NamedTuple):
    """A secret's byte offsets within a text and the index of the rule that matched it."""

    start: int
    rule: int
    end: int


class _MatchLocator:
    """Automata that locate the match boundaries for a single rule."""

    def __init__(self, rule: SecretRule):
        self.min_length = rule.min_length
        self.whole_match = rule.whole_match
        self.backward = Automaton.compile(
            [f"({rule.context})({rule.secret})"], backward=True
        )
        self.context = Automaton.compile([rule.context], anchored=True)
        self.secret = Automaton.compile([rule.secret], anchored=True)
        if self.secret.accepts[0, 0]:
            raise ValueError(f"the secret of rule {rule.kind} may be empty")

    def spans(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Yield the byte range of each secret that the rule matches."""
        states = self.backward.states(np.frombuffer(data, np.uint8)[::-1])
        match_end = 0
        for match_start in np.flatnonzero(
            self.backward.accepts[states[::-1], 0]
        ).tolist():
            if match_start < match_end:
                continue
            secret_starts = self.context.match_ends(data, match_start)
            match_end, start = max(
                (end, start)
                for start in secret_starts
                for end in self.secret.match_ends(data, start)[-1:]
            )
            if len(data[start:match_end].decode(errors="replace")) >= self.min_length:
                yield match_start if self.whole_match else start, match_end


class _Scanner:
    """A compiled set of rules."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.locators = [_MatchLocator(rule) for rule in rules]
        self.combined = Automaton.compile(
            [f"({rule.context})({rule.secret})" for rule in rules]
        )

    def scan(self, texts: list[bytes]) -> dict[int, list[_SecretMatch]]:
        """Return sorted matches keyed by index in `texts`, omitting texts with no matches."""
        data, offsets = _concat_texts(texts)
        states = self.combined.states(np.frombuffer(data, np.uint8))
        match_ends = np.flatnonzero(self.combined.accepts.any(axis=1)[states])
        rows = np.searchsorted(offsets, match_ends, "right") - 1
        accepted = self.combined.accepts[states[match_ends]]

        matches_by_row = defaultdict(list)
        for rule_idx in np.flatnonzero(accepted.any(axis=0)).tolist():
            matched_rows = np.unique(rows[accepted[:, rule_idx]]).tolist()
            data, offsets = _concat_texts([texts[row] for row in matched_rows])
            for start, end in self.locators[rule_idx].spans(data):
                text_idx = np.searchsorted(offsets, start, "right") - 1
                matches_by_row[matched_rows[text_idx]].append(
                    _SecretMatch(
                        start - offsets[text_idx], rule_idx, end - offsets[text_idx]
                    )
                )
        return {row: sorted(matches) for row, matches in matches_by_row.items()}


@cache
def _get_scanner(rules: tuple[SecretRule, ...]) -> _Scanner:
    return _Scanner(rules)


def _concat_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Join the texts with `SEPARATOR` and return the result with each text's start offset."""
    return SEPARATOR.join(texts), np.cumsum([0, *(len(text) + 1 for text in texts)])


def _split_around_secrets(text: bytes, matches: list[_SecretMatch]) -> Iterator[bytes]:
    """Yield the text segments before, between and after the secrets, merging overlapping or adjacent spans."""
    yield text[: matches[0].start]
    merged_end = matches[0].end
    for match in matches[1:]:
        if match.start > merged_end:
            yield text[merged_end : match.start]
        merged_end = max(merged_end, match.end)
    yield text[merged_end:]
