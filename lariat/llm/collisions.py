"""Assign a unique surrogate to each entity in a corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.operators.joins import lookup_join
from lariat.workspace import pin, union_all

ENTITY_KEYS = ["kind", "value"]

# When none of an entity's candidates is available, its candidate count is multiplied by this factor.
_CANDIDATE_GROWTH_FACTOR = 8


def assign_unique_surrogates(
    entities: DataFrame, mentions: DataFrame, candidate_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return `kind`, `value`, `surrogate` and its zero-based candidate `rank` for each of the distinct `entities`.

    Surrogates are unique and never equal a real value that occurs in the same text as their entity.
    `mentions` holds distinct rows of `text_key`, `kind` and `value`. `candidate_fn(n)` returns the first n
    surrogates from an entity's unbounded sequence of candidates.
    """
    pending = entities.withColumn("n_options", F.lit(1))
    assignments = []
    while not assignments or not pending.isEmpty():
        candidates = pending.select(
            *ENTITY_KEYS,
            F.posexplode(candidate_fn(F.col("n_options"))).alias("rank", "surrogate")
        )
        if assignments:
            candidates = candidates.join(
                union_all(assignments).select("surrogate"), "surrogate", "anti"
            )
        valid = _drop_cooccurring_candidates(pin(candidates), mentions)
        best = pin(
            valid.groupBy(*ENTITY_KEYS).agg(
                F.min(F.struct("rank", *ENTITY_KEYS, "surrogate")).alias("wish")
            )
        )
        assigned = pin(
            best.groupBy("wish.surrogate")
            .agg(F.min("wish").alias("wish"))
            .select("wish.*")
        )
        unassigned = pending.join(
            assigned.select(*ENTITY_KEYS), ENTITY_KEYS, "anti"
        ).join(best, ENTITY_KEYS, "left")
        n_candidates = F.col("n_options") * F.when(
            F.isnull("wish"), _CANDIDATE_GROWTH_FACTOR
        ).otherwise(1)
        pending = pin(unassigned.withColumn("n_options", n_candidates).drop("wish"))
        assignments.append(assigned)
    return union_all(assignments)


def _drop_cooccurring_candidates(
    candidates: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Drop candidate surrogates that occur as a real value in any text that mentions their entity."""
    candidate_lists = candidates.groupBy(*ENTITY_KEYS).agg(
        F.collect_list("surrogate").alias("surrogates")
    )
    joined = lookup_join(
        mentions, candidate_lists, ENTITY_KEYS, rows=candidates.count()
    )
    text_candidates = joined.select(
        "text_key", *ENTITY_KEYS, F.explode("surrogates").alias("surrogate")
    )
    real_values = mentions.select("text_key", F.col("value").alias("surrogate"))
    collisions = (
        text_candidates.join(real_values, ["text_key", "surrogate"], "semi")
        .drop("text_key")
        .distinct()
    )
    return candidates.join(collisions, [*ENTITY_KEYS, "surrogate"], "anti")
