"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source and converted to sampling rates. Each document is then emitted `floor(rate)` times,
plus once more with probability equal to the rate's fractional part. Only built-in Spark functions are used.
A null source is treated as a separate source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import null_to_zero
from lariat.llm.labelled import uniform_draw
from lariat.llm.texts import word_count
from lariat.operators.joins import lookup_join
from lariat.operators.numbering import with_row_index
from lariat.workspace import pin


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum `size` per `source` into `source_size`. `size` defaults to the word count of `text`."""
    size = word_count("text") if size is None else size
    return pin(
        docs.groupBy("source").agg(
            null_to_zero(F.sum(size)).cast("long").alias("source_size")
        )
    )


def with_cycling_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin to the sources in code point order, nulls last."""
    ranked = with_row_index(sizes, [F.col("source").asc_nulls_last()], "rank")
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    ).drop("rank")


def compute_mixing_rates(
    sources: DataFrame, total_share: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Add `target` and `rate` to a table of `source`, `source_size` and `weight`.

    A budget of `total_share` times the total size is allocated by weight. Each target is capped at `max_rate` times
    its source's size, and the excess is redistributed until no target exceeds its cap. If all sources are capped,
    the mix is smaller than requested. A source with size 0 or without a positive weight gets target and rate 0.
    """
    if total_share < 0 or max_rate <= 0:
        raise ValueError(
            "total_share must not be negative and max_rate must be positive"
        )
    sources = pin(sources)
    weight = F.greatest("weight", F.lit(0.0))
    max_target = F.col("source_size") * float(max_rate)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_target <= weight * size_per_weight
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            null_to_zero(F.sum(F.when(is_capped, F.col("source_size")))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = (
            total_share * total_size - max_rate * capped_size
        ) / uncapped_weight
        prev_n_capped = n_capped
    target = F.least(max_target, weight * size_per_weight)
    return sources.withColumns(
        {"target": target, "rate": null_to_zero(F.try_divide(target, "source_size"))}
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the source's `source_size`, `target` and `rate` to each row, plus `copies`, the row's count in the mix.

    The extra copy is sampled using a hash of the seed and `doc_id`, so rows with equal ids, or with null ids,
    share the same random draw. Rows whose source is missing from `rates` get 0 copies.
    """
    added_cols = ["source_size", "target", "rate", "copies"]
    return _draw_copy_counts(docs.drop(*added_cols), rates, seed).select(
        "row.*", *added_cols
    )


def resample_corpus(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged the number of times given by `with_copy_counts`."""
    repeated = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return _draw_copy_counts(docs, rates, seed).select("row", repeated).select("row.*")


def _draw_copy_counts(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    # Null struct fields compare equal, so a struct join key is null-safe and the null source matches its rate.
    join_key = F.struct(F.col("source").cast("string")).alias("key")
    keyed_docs = docs.select(
        join_key, F.struct("*").alias("row"), uniform_draw(seed, "doc_id").alias("draw")
    )
    joined = lookup_join(
        keyed_docs,
        rates.select(join_key, "source_size", "target", "rate"),
        ["key"],
        "left",
    )
    base_copies = F.floor("rate")
    return joined.withColumn(
        "copies",
        null_to_zero(
            base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("long")
        ),
    )
