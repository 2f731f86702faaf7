"""Column expressions for sparse vectors, represented as arrays of `(feature_id, value)` structs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lariat.functions.numeric import (
    ColumnOrName,
    finite_or_null,
    is_finite,
    null_to_zero,
)

VECTOR_TYPE = "array<struct<feature_id:bigint,value:double>>"


def make_cell(feature_id: Column, value: Column) -> Column:
    """Build the `(feature_id, value)` struct for one sparse vector element."""
    return F.struct(feature_id.cast("long").alias("feature_id"), value.alias("value"))


def null_to_empty_vector(vector: ColumnOrName) -> Column:
    """Replace a null vector with an empty array."""
    return F.coalesce(vector, F.array().cast(VECTOR_TYPE))


def from_dense(values: ColumnOrName) -> Column:
    """Convert a dense array to a vector with one cell per index. Null and non-finite elements become 0."""
    return null_to_empty_vector(
        F.transform(
            values,
            lambda x, i: make_cell(i, null_to_zero(finite_or_null(x.cast("double")))),
        )
    )


def canonicalize_vector(vector: ColumnOrName) -> Column:
    """Drop cells with null fields or non-finite values, sort by feature id and sum duplicate features.

    This is a row-level operation, so it needs no shuffle and supports streaming DataFrames.
    """
    valid_cells = F.filter(
        null_to_empty_vector(vector),
        lambda x: x.feature_id.isNotNull() & is_finite(x.value),
    )
    return _evaluate_once(F.sort_array(valid_cells), _sum_duplicate_features)


def _sum_duplicate_features(ordered: Column) -> Column:
    """Sum the values of duplicate feature ids in a sorted vector."""
    size = F.size(ordered)
    run_starts = F.filter(
        F.sequence(F.lit(0), size - 1),
        lambda i: ~F.get(ordered, i - 1).feature_id.eqNullSafe(ordered[i].feature_id),
    )

    def sum_run(start: Column, end: Column) -> Column:
        run = F.slice(ordered, start + 1, end - start)
        return make_cell(
            ordered[start].feature_id,
            F.aggregate(run, F.lit(0.0), lambda acc, x: acc + x.value),
        )

    def sum_runs(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: sum_run(start, F.coalesce(F.get(starts, i + 1), size)),
        )

    has_duplicates = F.size(F.array_distinct(ordered.feature_id)) < size
    return F.when(has_duplicates, _evaluate_once(run_starts, sum_runs)).otherwise(
        ordered
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside an array lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
