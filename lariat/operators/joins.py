"""Skew-tolerant joins for tables where one key, such as a constant feature, accounts for many of the rows.

Hot keys are detected by sampling. The sample affects only how rows are distributed, never the join result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.limits import Limits
from lariat.workspace import pin

_ROW_OVERHEAD_BYTES = 40
_NUMBER_BYTES = 8
_TEXT_BYTES = 256
_SAMPLED_ROWS_PER_TASK = 4000


def max_broadcast_rows(table: DataFrame) -> int:
    """Estimate how many rows with the table's schema fit within the broadcast limit."""
    row_bytes = sum(
        _TEXT_BYTES if "string" in dtype else _NUMBER_BYTES for _, dtype in table.dtypes
    )
    return Limits.of(table.sparkSession).broadcast_bytes // (
        _ROW_OVERHEAD_BYTES + row_bytes
    )


def fits_broadcast(table: DataFrame, rows: int | None = None) -> bool:
    """Check whether a table is small enough to broadcast. Triggers a count unless `rows` bounds its size."""
    return (table.count() if rows is None else rows) <= max_broadcast_rows(table)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows: int | None = None,
) -> DataFrame:
    """Join `facts` to a lookup table with one row per key, using a broadcast join if it fits, else a salted join.

    `how` is an inner, left, semi or anti join. `rows` is a known upper bound on the table's size. It is
    required for tables with array columns, and must count their elements.
    """
    if fits_broadcast(table, rows):
        return facts.join(F.broadcast(table), list(keys), how)
    return salted_join(facts, table, keys, how)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_facts: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `facts` across as many tasks as its rows need.

    `n_facts` is a known upper bound on the number of fact rows. Salting is skipped if they all fit in one task.
    """
    keys = list(keys)
    if n_facts is not None and n_facts <= Limits.of(facts.sparkSession).cells_per_task:
        return facts.join(table, keys, how)
    hot_keys = F.broadcast(
        _find_hot_keys(facts, keys, max_broadcast_rows(table)).where("_load > 1")
    )
    n_salts = F.coalesce(F.ceil("_load"), F.lit(1))
    row_hash = F.xxhash64(
        *[name for name, dtype in facts.dtypes if "map<" not in dtype]
    )
    salted_facts = facts.join(hot_keys, keys, "left").select(
        *facts.columns, F.pmod(row_hash, n_salts).alias("_salt")
    )
    replicated_table = table.join(hot_keys, keys, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_facts.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def hybrid_skew_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join `facts` to a large table, using a broadcast join for hot keys and a shuffle join for the rest.

    When a few keys account for most fact rows this shuffles far less data than `salted_join`, but it reads both
    sides twice, so it is best suited to inputs that are plain scans.
    """
    keys = list(keys)
    hot_keys = F.broadcast(_find_hot_keys(facts, keys, max_broadcast_rows(table)))
    hot_joined = facts.join(F.broadcast(table.join(hot_keys, keys, "semi")), keys)
    return hot_joined.union(facts.join(hot_keys, keys, "anti").join(table, keys))


def _find_hot_keys(facts: DataFrame, keys: Sequence[str], max_keys: int) -> DataFrame:
    """Find the keys that exceed `1 / max_keys` of the sampled facts, which guarantees fewer than `max_keys` results.

    `_load` estimates how many tasks a key would fill. The result is pinned, so both join sides see the same keys.
    """
    rows_per_task = Limits.of(facts.sparkSession).cells_per_task
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    counts = pin(
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_count"))
    )
    n_sampled = counts.agg(F.sum("_count")).first()[0] or 0
    load = (F.col("_count") / (fraction * rows_per_task)).alias("_load")
    return counts.where(F.col("_count") * max_keys > n_sampled).select(*keys, load)
