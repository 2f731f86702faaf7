"""Exact all-pairs cosine similarity search over feature columns, without a full self-join of long rows.

Short rows hold most cells but few pairs, so their products are summed directly. Long rows would generate
millions of pairs each. Their contribution to a cosine is bounded by the two features' norms over those
rows. Features that could reach the threshold on long rows alone have their products summed through a tiled
self-join. For other pairs the long rows are looked up only if that bound cannot prune the pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import square
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import LabeledMatrix
from lariat.workspace import pin

_NEGLIGIBLE_CELL = 1e-12
_COSINE_DECIMALS = 6
_ROWS_PER_SLICE = 256
_PAIR_KEYS = ["feature_a", "feature_b"]


def find_collinear_features(
    matrix: LabeledMatrix,
    features: DataFrame,
    min_cosine: float,
    min_shared: int,
    short_row: int = 64,
) -> DataFrame:
    """Find all pairs of the given `feature_id`s with an absolute cosine similarity of at least `min_cosine`.

    A pair must also have non-zero cells in at least `min_shared` common examples. Returns `feature_a`,
    a larger `feature_b`, `n_shared` and the signed `cosine`. `short_row` affects only performance.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, got {min_shared}")
    cells = _normalize_cells(matrix, features, min_shared, short_row)
    short_rows = cells.where(F.col("row_size") <= short_row)
    long_rows = cells.where(F.col("row_size") > short_row)
    threshold = min_cosine - 10.0**-_COSINE_DECIMALS

    a, b = F.col("a"), F.col("b")
    long_cosine_bound = a.long_norm * b.long_norm
    long_shared_bound = F.least(a.n_long, b.n_long)
    passes_norm_filter = (a.peak * b.mass >= threshold) & (b.peak * a.mass >= threshold)
    is_long_candidate = (F.col("cell.long_norm") >= threshold) & (
        F.col("cell.n_long") >= min_shared
    )
    long_pairs = _pairs_by_tiles(
        long_rows.where(is_long_candidate), short_row
    ).withColumn("is_long", F.lit(True))
    pairs = _with_product(
        _pairs_in_short_rows(short_rows)
        .withColumn("is_long", F.lit(False))
        .unionByName(long_pairs)
    )
    candidates = pin(
        pairs.where(passes_norm_filter)
        .groupBy(a.feature_id.alias("feature_a"), b.feature_id.alias("feature_b"))
        .agg(
            F.sum("cosine").alias("cosine"),
            F.sum("n_shared").alias("n_shared"),
            F.max("is_long").alias("is_complete"),
            F.max(long_cosine_bound).alias("long_reach"),
            F.max(long_shared_bound).alias("long_shared"),
            F.max(a.n_long <= b.n_long).alias("a_is_rarer"),
        )
        .withColumn(
            "long_reach",
            F.when(F.col("is_complete"), 0.0).otherwise(F.col("long_reach")),
        )
        .where(F.abs("cosine") + F.col("long_reach") >= threshold)
        .where(F.col("n_shared") + F.col("long_shared") >= min_shared)
    )
    return (
        candidates.select(*_PAIR_KEYS, "cosine", "n_shared")
        .unionByName(_products_in_long_rows(candidates, long_rows))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("n_shared").alias("n_shared"), F.sum("cosine").alias("cosine"))
        .where(
            (F.col("n_shared") >= min_shared)
            & (F.round(F.abs("cosine"), _COSINE_DECIMALS) >= min_cosine)
        )
    )


def _normalize_cells(
    matrix: LabeledMatrix, features: DataFrame, min_shared: int, short_row: int
) -> DataFrame:
    """Return `row_id`, `row_size` and a `cell` struct with the L2-normalized value and its column's pruning bounds."""
    cells = lookup_join(
        matrix.cells(), features.select("feature_id"), ["feature_id"], "semi"
    ).where(F.col("value") != 0)
    with_row_size = pin(
        cells.join(
            cells.groupBy("row_id").agg(F.count("*").alias("row_size")), "row_id"
        )
    )
    abs_value = F.abs("value")
    nonzero = F.abs("value") > _NEGLIGIBLE_CELL
    in_long_row = F.col("row_size") > short_row
    norm = F.sqrt(F.sum(square("value")))
    bounds = {
        "peak": F.try_divide(F.max(abs_value), norm),
        "mass": F.try_divide(F.sum(abs_value), norm),
        "long_norm": F.try_divide(
            F.sqrt(F.sum(square("value") * in_long_row.cast("int"))), norm
        ),
        "n_long": F.count_if(nonzero & in_long_row),
    }
    feature_stats = pin(
        with_row_size.groupBy("feature_id")
        .agg(
            norm.alias("norm"),
            F.count_if(nonzero).alias("n"),
            *[value.alias(name) for name, value in bounds.items()],
        )
        .where(F.col("n") >= min_shared)
    )
    cell = F.struct(
        "feature_id",
        (F.col("value") / F.col("norm")).alias("unit"),
        nonzero.alias("counts"),
        *bounds,
    )
    return lookup_join(with_row_size, feature_stats, ["feature_id"]).select(
        "row_id", "row_size", cell.alias("cell")
    )


def _with_product(pairs: DataFrame) -> DataFrame:
    """Add the contribution of same-row cells `a` and `b` to their feature pair's `cosine` and `n_shared`."""
    a, b = F.col("a"), F.col("b")
    return pairs.withColumns(
        {"cosine": a.unit * b.unit, "n_shared": (a.counts & b.counts).cast("long")}
    )


def _pairs_in_short_rows(cells: DataFrame) -> DataFrame:
    rows = cells.groupBy("row_id").agg(
        F.sort_array(F.collect_list("cell")).alias("cells")
    )
    suffix = F.slice("cells", F.col("place") + 2, F.size("cells"))
    return rows.select("cells", F.posexplode("cells").alias("place", "a")).select(
        "a", F.explode(suffix).alias("b")
    )


def _pairs_by_tiles(cells: DataFrame, tile_size: int) -> DataFrame:
    """Generate the cell pairs of each row with a tiled self-join, which distributes the row across many tasks."""
    n_tiles = cells.groupBy("row_id").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    tiled = cells.join(n_tiles, "row_id").select(
        "row_id",
        "cell",
        F.pmod(F.xxhash64("cell.feature_id"), "n_tiles"),
        F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)),
    )
    left = tiled.toDF("row_id", "a", "tile_a", "tile_b")
    right = tiled.toDF("row_id", "b", "tile_b", "tile_a")
    return (
        left.join(right, ["row_id", "tile_a", "tile_b"])
        .where("a.feature_id < b.feature_id")
        .select("a", "b")
    )


def _products_in_long_rows(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute long-row products by joining each pair to its rarer feature's rows, then looking up the other feature.

    A feature's rows are salted by a hash of `row_id`, so a frequent feature is spread across many tasks.
    """
    rarer = F.when(F.col("a_is_rarer"), F.col("feature_a")).otherwise(
        F.col("feature_b")
    )
    other = F.when(F.col("a_is_rarer"), F.col("feature_b")).otherwise(
        F.col("feature_a")
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.floor(F.col("long_shared") / _ROWS_PER_SLICE))
    )
    row_salt = F.pmod(
        F.xxhash64("row_id"), F.floor(F.col("a.n_long") / _ROWS_PER_SLICE) + 1
    )
    keyed = cells.select("row_id", "cell.feature_id", "cell")
    pairs = (
        candidates.where(F.col("long_reach") > 0)
        .select(
            *_PAIR_KEYS,
            rarer.alias("rarer"),
            other.alias("other"),
            all_salts.alias("slice"),
        )
        .join(
            keyed.toDF("row_id", "rarer", "a").withColumn("slice", row_salt),
            ["rarer", "slice"],
        )
        .join(keyed.toDF("row_id", "other", "b"), ["row_id", "other"])
    )
    return _with_product(pairs).select(*_PAIR_KEYS, "cosine", "n_shared")
