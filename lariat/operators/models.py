"""Collections of linear models, and metrics computed from their weights and hyperparameters alone."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import is_finite, null_to_zero, square
from lariat.limits import Limits
from lariat.operators.joins import fits_broadcast
from lariat.workspace import checkpoint_with_count, create_small_dataframe

DEFAULT_REG_PARAM = 0.01
DEFAULT_L1_RATIO = 1.0


@dataclass(frozen=True)
class SideBySide:
    """A batch of models in wide format, with one row per feature and one column per model.

    A single join against this table scores every model in the batch without row fan-out.

    Attributes:
        model_ids: the ids of the models in the batch.
        weights: the weights in wide format.
        stacked: the same weights in long format, one per row.
        pinned_rows: the row count of `weights` if it is checkpointed, otherwise None.
    """

    model_ids: Sequence[int]
    weights: DataFrame
    stacked: DataFrame
    pinned_rows: int | None = None

    @property
    def is_pinned(self) -> bool:
        """Whether `weights` is checkpointed and can be reused without recomputation."""
        return self.pinned_rows is not None

    @property
    def columns(self) -> list[str]:
        """The weight columns, in the order of `model_ids`."""
        return [name for name in self.weights.columns if name != "feature_id"]

    @cached_property
    def size_bound(self) -> int:
        """An upper bound on the row count of `weights`; exact if checkpointed or too large to broadcast."""
        if self.is_pinned:
            return self.pinned_rows
        n_weights = self.stacked.count()
        return (
            n_weights
            if fits_broadcast(self.weights, n_weights)
            else self.weights.count()
        )

    def pinned(self) -> "SideBySide":
        """Return a copy with `weights` checkpointed, for jobs that read it several times."""
        weights, n_rows = checkpoint_with_count(self.weights)
        return replace(self, weights=weights, pinned_rows=n_rows)

    def unpivot(self, **templates: str) -> Column:
        """Return a generator of one row per model: `model_id` and each SQL template applied to its column."""
        fields = {
            "model_id": f"CAST(array({', '.join(map(str, self.model_ids))}) AS array<bigint>)"
        }
        for name, template in templates.items():
            fields[name] = (
                f"CAST(array({', '.join(map(template.format, self.columns))}) AS array<double>)"
            )
        return F.inline(F.arrays_zip(*map(F.expr, fields.values()))).alias(*fields)


@dataclass(frozen=True)
class ModelSet:
    """A small set of linear models over one feature space. Each may have a weight for every feature.

    Attributes:
        catalog: `model_id`, `reg_param`, `l1_ratio`; one row per model, including models with no weights.
        weights: `model_id`, `feature_id`, `coefficient`; coefficients are finite and non-zero.
    """

    catalog: DataFrame
    weights: DataFrame

    @classmethod
    def from_tables(cls, catalog: DataFrame, weights: DataFrame) -> "ModelSet":
        """Build from raw tables, defaulting null hyperparameters and keeping only finite, non-zero coefficients."""
        settings = with_default_penalty(catalog).select(
            "model_id", "reg_param", "l1_ratio"
        )
        return cls(
            settings,
            weights.where(is_finite("coefficient") & (F.col("coefficient") != 0)),
        )

    @cached_property
    def model_ids(self) -> list[int]:
        """The model ids in the catalog, in ascending order."""
        return sorted(row.model_id for row in self.catalog.select("model_id").collect())

    def current(self) -> DataFrame:
        """Return `feature_id` and `coefficient` for the model with the highest id."""
        return self.weights.where(F.col("model_id").isin(self.model_ids[-1:])).drop(
            "model_id"
        )

    def side_by_side(self, model_ids: Sequence[int]) -> SideBySide:
        """Pivot the given models to wide format, filling missing coefficients with 0."""
        columns = [
            F.expr(
                f"coalesce(max(coefficient) FILTER (WHERE model_id = {model_id}), 0) AS model_{index}"
            )
            for index, model_id in enumerate(model_ids)
        ]
        long_df = self.weights.where(F.col("model_id").isin(list(model_ids)))
        wide_df = (
            long_df.groupBy("feature_id").agg(*columns)
            if columns
            else long_df.select("feature_id")
        )
        return SideBySide(model_ids, wide_df, long_df)

    @cached_property
    def passes(self) -> list[SideBySide]:
        """All models, split into one or more batches that are each scored in a single pass over the data."""
        batch_size = Limits.of(self.catalog.sparkSession).models_per_pass
        return [
            self.side_by_side(ids)
            for ids in list(batched(self.model_ids, batch_size)) or [()]
        ]


def with_default_penalty(settings: DataFrame) -> DataFrame:
    """Fill null `reg_param` and `l1_ratio` values with their defaults. NaN values are left unchanged."""
    defaults = {"reg_param": DEFAULT_REG_PARAM, "l1_ratio": DEFAULT_L1_RATIO}
    return settings.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def elastic_net_penalty(models: ModelSet) -> DataFrame:
    """Compute `n_nonzero`, `l1_norm`, `l2_norm` and the objective's `penalty` term for each model."""
    norms = models.weights.groupBy("model_id").agg(
        F.count("*").alias("n_nonzero"),
        F.sum(F.abs("coefficient")).alias("l1_norm"),
        F.sum(square("coefficient")).alias("sq_norm"),
    )
    l1_norm = null_to_zero("l1_norm")
    sq_norm = null_to_zero("sq_norm")
    l1_ratio = F.col("l1_ratio")
    return models.catalog.join(norms, "model_id", "left").select(
        "model_id",
        null_to_zero("n_nonzero").alias("n_nonzero"),
        l1_norm.alias("l1_norm"),
        F.sqrt(sq_norm).alias("l2_norm"),
        (
            F.col("reg_param") * (l1_ratio * l1_norm + (1 - l1_ratio) * sq_norm / 2)
        ).alias("penalty"),
    )


def compare_models(models: ModelSet) -> DataFrame:
    """Compute the overlap of selected features and the L2 distance between weights for each pair of models."""
    ids = models.model_ids
    batch = models.side_by_side(ids)
    indexed_pairs = [(index, *pair) for index, pair in enumerate(combinations(ids, 2))]
    pairs = create_small_dataframe(
        models.catalog.sparkSession,
        indexed_pairs,
        "pair int, model_a long, model_b long",
    )
    weight_pairs = F.array(
        *[F.expr(f"array({a}, {b})") for a, b in combinations(batch.columns, 2)]
    )
    a, b = F.col("sides")[0], F.col("sides")[1]
    totals = (
        batch.weights.select(
            F.posexplode(weight_pairs.cast("array<array<double>>")).alias(
                "pair", "sides"
            )
        )
        .groupBy("pair")
        .agg(
            F.count_if((a != 0) & (b != 0)).alias("n_both"),
            F.count_if((a != 0) | (b != 0)).alias("n_either"),
            F.count_if(F.signum(a) * F.signum(b) < 0).alias("n_opposite"),
            F.sum(square(a - b)).alias("sq_distance"),
        )
    )
    return pairs.join(totals, "pair", "left").select(
        "model_a",
        "model_b",
        *[
            null_to_zero(name).alias(name)
            for name in ("n_both", "n_either", "n_opposite")
        ],
        F.try_divide("n_both", "n_either").alias("jaccard"),
        F.sqrt(null_to_zero("sq_distance")).alias("l2_distance"),
    )
