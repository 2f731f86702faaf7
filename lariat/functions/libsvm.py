"""Spark expressions for parsing and formatting LIBSVM lines: `label index:value index:value ...`.

Tokens are delimited by spaces and tabs only. The 1-based indices in the text map to 0-based feature ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import ColumnOrName, as_column, is_finite
from lariat.functions.vectors import make_cell, null_to_empty_vector

OK = "ok"
SKIPPED = "skipped"
MALFORMED = "malformed"
MAX_FEATURE_INDEX = 2**31 - 1

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack space.
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_BLANK_OR_COMMENT = r"\A[ \t]*+(?:#|\z)"
_STARTS_WITH_LABEL = rf"\A[ \t]*+{_NUMBER}(?:[ \t]|\z)"
_LABEL_AND_PAIRS = rf"\A[ \t]*+{_NUMBER}(?:[ \t]++[0-9]++:{_NUMBER})*+[ \t]*+\z"


def parse_libsvm(
    df: DataFrame, column: str = "line", num_features: int | None = None
) -> DataFrame:
    """Add `status`, `reason`, `label` and `features` to a batch or streaming DataFrame of LIBSVM lines.

    Blank lines and comments are marked `skipped`. Lines that are invalid or have an index above `num_features`
    are marked `malformed`, with a rejection reason. Only `ok` lines have a label and features. Features are
    sorted by feature id, and explicit zeros are preserved. Malformed input never fails the job.
    """
    line = F.coalesce(column, F.lit(""))
    tokens = F.col("_tokens")
    pairs = F.col("_pairs")
    label = F.col("_label")
    tokens_expr = F.when(
        line.rlike(_LABEL_AND_PAIRS), F.split(F.btrim(line, F.lit(" \t")), "[ \t:]+")
    )
    is_skipped = line.rlike(_BLANK_OR_COMMENT)
    max_index = MAX_FEATURE_INDEX if num_features is None else num_features
    validated_df = (
        df.withColumn("_tokens", tokens_expr)
        .withColumns(
            {
                "_label": F.get(tokens, 0).try_cast("double"),
                "_pairs": _parse_sorted_pairs(tokens),
            }
        )
        .withColumn(
            "_reason",
            F.when(~is_skipped, _rejection_reason(line, label, pairs, max_index)),
        )
    )
    is_ok = ~is_skipped & F.col("_reason").isNull()
    parsed_struct = F.struct(
        F.when(is_ok, OK)
        .when(is_skipped, SKIPPED)
        .otherwise(MALFORMED)
        .alias("status"),
        F.col("_reason").alias("reason"),
        F.when(is_ok, label).alias("label"),
        F.when(is_ok, pairs).alias("features"),
    )
    # The generator blocks predicate pushdown, so filtering on `status` does not parse the line again.
    return validated_df.select(*df.columns, F.inline(F.array(parsed_struct)))


def parse_valid_examples(df: DataFrame, column: str = "line") -> DataFrame:
    """Return the valid rows, with the text column replaced by `label` and `features`."""
    return (
        parse_libsvm(df, column)
        .where(F.col("status") == OK)
        .drop(column, "status", "reason")
    )


def format_libsvm(label: ColumnOrName, features: ColumnOrName) -> Column:
    """Format an example as a LIBSVM line. Numeric values round-trip exactly."""
    pairs = F.transform(features, lambda x: F.concat_ws(":", x.feature_id + 1, x.value))
    return F.concat_ws(" ", as_column(label).cast("string"), pairs)


def _parse_sorted_pairs(tokens: Column) -> Column:
    """Parse `[label, index, value, ...]` into a sorted sparse vector. Indices that overflow 64 bits get a null id."""
    positions = F.when(
        F.size(tokens) > 1, F.sequence(F.lit(1), F.size(tokens) - 1, F.lit(2))
    )
    cells = F.transform(
        positions,
        lambda i: make_cell(
            tokens[i].try_cast("long") - 1, tokens[i + 1].try_cast("double")
        ),
    )
    return F.sort_array(null_to_empty_vector(cells))


def _rejection_reason(
    line: Column, label: Column, pairs: Column, max_index: int
) -> Column:
    """Return the rejection reason, or null for a valid line. A null `label` indicates a syntax error."""
    size = F.size(pairs)
    in_range = (F.get(pairs, 0).feature_id >= 0) & (
        F.get(pairs, size - 1).feature_id < max_index
    )
    return (
        F.when(
            label.isNull() & ~line.rlike(_STARTS_WITH_LABEL), "label is not a number"
        )
        .when(label.isNull(), "token is not an index:value pair")
        .when((size > 0) & ~in_range.eqNullSafe(True), "index out of range")
        .when(F.size(F.array_distinct(pairs.feature_id)) < size, "repeated index")
        .when(~is_finite(label), "label overflows")
        .when(
            ~is_finite(F.array_min(pairs.value)) | ~is_finite(F.array_max(pairs.value)),
            "value overflows",
        )
    )
