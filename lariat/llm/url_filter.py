"""Allow or block URLs using explicit rules, falling back to logistic regression on hashed character n-grams."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.llm.additive_model import logistic
from lariat.llm.labelled import collect_sample
from lariat.llm.texts import code_points, flatten_bytes, map_chunks
from lariat.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = range(3, 6)

# This character cannot appear in a host or a path, so it is safe to use as their delimiter.
_BOUNDARY_MARKER = "#"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model: a URL's block log-odds are `intercept` plus the `weights` of its hashed n-grams.

    Host and path n-grams use different hash seeds, and each set is normalized to unit length
    so that a long path cannot outweigh the host.
    """

    weights: np.ndarray
    intercept: float

    def block_scores(self, marked_urls: pa.Array) -> pa.Array:
        """Predict the block probability for each URL in a chunk. URLs must already have boundary markers."""
        rows, buckets, values = _hash_ngrams(marked_urls, len(self.weights))
        return pa.array(
            logistic(
                self.intercept
                + np.bincount(rows, values * self.weights[buckets], len(marked_urls))
            )
        )


def fit_url_model(
    labelled_urls: DataFrame,
    max_training_rows: int = 20_000,
    n_buckets: int = 2**18,
    l2_penalty: float = 1e-5,
    n_steps: int = 200,
    seed: int = 0,
) -> UrlModel:
    """Train on a sample of at most `max_training_rows` distinct rows of `url` and `label` (1: block, 0: allow).

    Rows with any other label are ignored. Runs `n_steps` of AdaGrad to minimize the mean logistic loss plus
    `l2_penalty / 2` times the sum of squared weights. With no training examples, every URL scores 0.5.
    """
    examples = labelled_urls.where(F.col("label").isin(0, 1)).select(
        _add_boundary_markers("url").alias("address"), "label"
    )
    sample = collect_sample(examples.distinct(), max_training_rows, seed)
    labels = sample["label"].to_numpy()
    rows, buckets, values = _hash_ngrams(sample["address"].combine_chunks(), n_buckets)
    active_buckets, columns = np.unique(buckets, return_inverse=True)

    # The last parameter is the intercept.
    parameters = np.zeros(len(active_buckets) + 1)
    sum_squared_gradients = np.full(len(active_buckets) + 1, 1e-8)
    for _ in range(n_steps):
        log_odds = parameters[-1] + np.bincount(
            rows, values * parameters[columns], len(labels)
        )
        errors = (logistic(log_odds) - labels) / max(len(labels), 1)
        weight_gradient = (
            np.bincount(columns, values * errors[rows], len(active_buckets))
            + l2_penalty * parameters[:-1]
        )
        gradient = np.append(weight_gradient, errors.sum())
        sum_squared_gradients += gradient**2
        parameters -= 0.5 * gradient / np.sqrt(sum_squared_gradients)
    weights = np.zeros(n_buckets, np.float32)
    weights[active_buckets] = parameters[:-1]
    return UrlModel(weights, float(parameters[-1]))


def with_url_verdicts(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_score` and `verdict` for each `url`, in one pass without a shuffle.

    `rules` maps patterns such as `example.com/en/` to `allow` or `block`. A pattern matches its host and all
    subdomains when its path is a prefix of the URL's path; the longest match takes precedence. If none matches,
    `rule` is null and the URL is blocked if its score exceeds `threshold`. A null URL, or one without `://`, has an
    empty host and path and matches no rule.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK} or any(
        pattern[:1] in "/" for pattern in rules
    ):
        raise ValueError(
            f"a rule starts with a host, and its verdict is {ALLOW} or {BLOCK}"
        )
    rule_matches = [
        F.when(_matches_pattern(pattern), pattern)
        for pattern in sorted(rules, key=lambda rule: (-len(rule), rule))
    ]
    block_patterns = [pattern for pattern, verdict in rules.items() if verdict == BLOCK]
    is_blocked = F.when(F.col("rule").isNull(), F.col("block_score") > threshold)
    is_blocked = is_blocked.otherwise(F.col("rule").isin(block_patterns))
    return (
        pages.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("rule", F.coalesce(*rule_matches, F.lit(None).cast("string")))
        .withColumn(
            "block_score",
            map_chunks(
                _add_boundary_markers("url"), model.block_scores, "double", _CHUNK_BYTES
            ),
        )
        .withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
    )


def _matches_pattern(pattern: str) -> Column:
    domain, slash, path_prefix = pattern.partition("/")
    return F.concat(F.lit("."), "host").endswith(f".{domain.lower()}") & F.col(
        "path"
    ).startswith(slash + path_prefix)


def _add_boundary_markers(url: str) -> Column:
    """Format a URL column as `#host##path#`."""
    return F.concat(
        F.lit(_BOUNDARY_MARKER),
        url_host(url),
        F.lit(2 * _BOUNDARY_MARKER),
        url_path(url),
        F.lit(_BOUNDARY_MARKER),
    )


def _hash_ngrams(
    marked_urls: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format: the row, hash bucket and value of each n-gram."""
    chars = code_points(flatten_bytes(pc.utf8_lower(marked_urls))[0]).astype(np.uint64)
    # Part 2i is the host of row i and part 2i + 1 is its path, each including its boundary markers.
    part_ids = (np.cumsum(chars == ord(_BOUNDARY_MARKER)) - 1) // 2
    hashes = (part_ids % 2 + 1).astype(np.uint64) * _HASH_MULTIPLIER
    buckets = []
    ngram_part_ids = []
    for length in range(1, GRAM_LENGTHS.stop):
        last_chars = chars[length - 1 :]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * _HASH_MULTIPLIER
        if length in GRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                part_ids[: len(last_chars)] == part_ids[length - 1 :]
            )
            buckets.append((hashes[valid_starts] >> 32).astype(np.int64) % n_buckets)
            ngram_part_ids.append(part_ids[valid_starts])
    ngram_part_ids = np.concatenate(ngram_part_ids)
    return (
        ngram_part_ids // 2,
        np.concatenate(buckets),
        np.bincount(ngram_part_ids)[ngram_part_ids] ** -0.5,
    )
