"""Predefined corpus queries that take `(spark, data_dir)` and use the same settings as the corpus pipeline.

`data_dir` contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
"""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lariat.llm import bpe, mixing
from lariat.llm.embedding_dedup import CosineSearchConfig, find_near_duplicate_vectors
from lariat.llm.html_extraction import extract_main_text
from lariat.llm.quality_classifier import fit_quality_classifier, with_quality_scores
from lariat.llm.quality_rules import fit_quality_rules, with_quality_verdicts
from lariat.llm.secret_scan import BASE_RULES, RULES, with_secrets
from lariat.llm.simhash import SimHashConfig, find_near_duplicate_groups
from lariat.llm.surrogates import with_surrogates
from lariat.llm.texts import word_count
from lariat.workspace import pin

SURROGATE_KEY_SETTING = "spark.lariat.surrogateSecret"
TRIAL_SURROGATE_KEY = "public key for trial runs"
TOKENIZER_FILE = "byte_bpe_50k.json"

SIMHASH = SimHashConfig(shingle_words=3, radius=2, seed=42)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_RATE = 2.0
N_FOLDS, QUALITY_CUTOFF = 5, 0.3
MIN_COSINE = 0.93


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `doc_id` and `label` (1 for high quality, 0 for low quality)."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def corpus_rates(source_sizes: DataFrame) -> DataFrame:
    """Compute the corpus mixing rates from the source sizes."""
    return mixing.compute_mixing_rates(
        mixing.with_cycling_weights(source_sizes, SOURCE_WEIGHTS), MIX_SHARE, MAX_RATE
    )


def load_corpus_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the corpus tokenizer from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return bpe.BytePairCodec.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their spans.

    The key is read from the session config `spark.lariat.surrogateSecret`. If it is unset, a publicly known key
    is used, so anyone can reverse the replacement.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY).encode()
    pseudonymized_df = with_surrogates(read_table(spark, data_dir, "documents"), key)
    return pseudonymized_df.select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        "entities",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SIMHASH
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and the isolation forest."""
    docs = read_table(spark, data_dir, "documents")
    verdicts_df = with_quality_verdicts(
        docs, fit_quality_rules(docs, quality_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


# SQL for the columns of `quality_verdicts` that do not depend on the isolation forest.
BASE_RULE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered FROM repeats, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes_df = pin(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    copy_counts_df = mixing.with_copy_counts(
        doc_sizes_df,
        corpus_rates(mixing.compute_source_sizes(doc_sizes_df, F.col("size"))),
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return copy_counts_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those spans, and the spans of all rules.

    Base rule spans cover the whole match, so an assignment's span starts at the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = tuple(replace(rule, whole_match=rule in BASE_RULES) for rule in RULES)
    return with_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(False)
    )
    model = fit_quality_classifier(
        docs, quality_labels(spark, data_dir).where(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return with_quality_scores(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label, and whether it is its group's representative."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"),
        CosineSearchConfig(MIN_COSINE),
        within="label",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.with_round_trip(
        read_table(spark, data_dir, "documents"), load_corpus_codec()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
