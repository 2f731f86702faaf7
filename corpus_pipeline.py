"""Corpus preprocessing pipeline: quality filtering, near-deduplication, secret redaction, mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve the columns of `docs`, including any extra columns. Every stage accepts an empty DataFrame.
The first stage drops null and empty texts; the other stages document how they handle them.

Stages that run Python code cap the session's Arrow batch size at 4 MB, unless a limit is already configured.
`run` restores the original setting on exit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lariat.llm import queries
from lariat.llm.bpe import with_tokens
from lariat.llm.mixing import resample_corpus, compute_source_sizes
from lariat.llm.quality_rules import drop_low_quality, fit_quality_rules
from lariat.llm.secret_scan import redact_secrets
from lariat.llm.simhash import drop_near_duplicates
from lariat.workspace import pin_columns, session_settings

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and an isolation forest calibrated on the labels in `sf_dir`."""
    _configure_small_batches(spark)
    return drop_low_quality(
        docs, fit_quality_rules(docs, queries.quality_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts with no words form a single cluster."""
    _configure_small_batches(spark)
    return drop_near_duplicates(docs, queries.SIMHASH)


def redact_document_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace secrets with placeholders, keeping all rows. Recompute `n_chars` if present (null for null text)."""
    _configure_small_batches(spark)
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled rows keep their `doc_id`; null text counts as 0 words."""
    return resample_corpus(docs, queries.corpus_rates(compute_source_sizes(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `n_tokens` and `token_ids` for each row. Null text produces no tokens."""
    _configure_small_batches(spark)
    return with_tokens(docs, queries.load_corpus_codec()).select(
        "doc_id", "source", "n_tokens", "token_ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact_document_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written below `spark.checkpoint.dir` and reread."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with session_settings(
        spark, {_BATCH_SETTING: spark.conf.get(_BATCH_SETTING, _BATCH_BYTES)}
    ):
        for name, stage in STAGES:
            docs = pin_columns(stage(spark, docs, sf_dir), name)
    return docs


def _configure_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batch size if unset. Operators process 1-2 MB at a time, so larger batches waste off-heap memory."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
