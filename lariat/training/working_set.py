"""The candidate features that the optimizer may update in a stage, and selection of the core subset."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lariat.functions.numeric import floor_divide, null_to_zero
from lariat.operators.joins import lookup_join
from lariat.training.penalties import INTERCEPT, Penalty

# Above this occupancy, the core has too little capacity left for new features.
_OCCUPANCY_THRESHOLD = 0.7


@dataclass(frozen=True)
class WorkingSet:
    """Candidate features for a stage. The weights of all other features stay fixed at zero.

    Attributes:
        candidates: `sample`, `width`, `feature_id`, `n_cells`, `weights` (one per model), `is_active` (the weight
            is or is certain to become nonzero) and `priority` for core selection (active features rank first).
        group_size: the size of the feature groups that are added to the core as a unit.
        has_active: false if it is known that no penalised feature is active.
    """

    candidates: DataFrame
    group_size: int
    has_active: bool = True

    @classmethod
    def initial(
        cls,
        features: DataFrame,
        penalties: Sequence[Penalty],
        initial_weights: DataFrame | None,
    ) -> "WorkingSet":
        """Select candidates from `ShardedMatrix.features`, ranked by `promise` as no gradient is available yet.

        Sparse penalties start with the `is_leading` features and those with a nonzero initial weight.
        """
        group_size = penalties[0].group_size
        all_sparse = all(penalty.is_sparse for penalty in penalties)
        features = features.where("promise > 0")
        weight = F.lit(0.0)
        if initial_weights is not None:
            features = lookup_join(
                features,
                initial_weights.select("feature_id", "coefficient"),
                ["feature_id"],
                "left",
            )
            weight = null_to_zero("coefficient")
        is_active = (
            (weight != 0) | (F.col("feature_id") == INTERCEPT)
            if all_sparse
            else F.lit(True)
        )
        features = features.where(is_active | F.col("is_leading"))
        priority = F.when(is_active, F.col("promise")).otherwise(-1 / F.col("promise"))
        if group_size > 1:
            priority = F.max(priority).over(
                Window.partitionBy("sample", floor_divide("feature_id", group_size))
            )
        new_columns = {
            "weights": F.array_repeat(weight, len(penalties)),
            "is_active": is_active,
            "priority": priority,
        }
        return cls(
            features.withColumns(new_columns),
            group_size,
            initial_weights is not None or not all_sparse,
        )

    @classmethod
    def from_report(
        cls, report: DataFrame, model_indices: Sequence[int], group_size: int
    ) -> "WorkingSet":
        """Select the features in a stage report that have positive priority for any model in `model_indices`."""
        weights, priorities = (
            ", ".join(f"{name}[{index}]" for index in model_indices)
            for name in ("weights", "priorities")
        )
        candidates = report.selectExpr(
            "sample", "width", "inline(candidates)"
        ).selectExpr(
            "sample",
            "width",
            "feature_id",
            "n_cells",
            f"array({weights}) AS weights",
            f"least(0, {weights}) < greatest(0, {weights}) AS is_active",
            f"greatest(0, {priorities}) AS priority",
        )
        return cls(candidates.where("priority > 0"), group_size)

    @property
    def size(self) -> int:
        """The number of candidates."""
        return self._census.n_features

    def fits(self, core_size: int) -> bool:
        """Return whether a core of this size holds each sample's active features with spare capacity."""
        if not self.has_active:
            return True
        max_groups = self._places(core_size)
        return (
            self._census.n_groups <= max_groups
            or self._census.n_active <= _OCCUPANCY_THRESHOLD * max_groups
        )

    def fits_whole(self, n_features: int) -> bool:
        """Return whether all of each sample's candidates fit in a core of size `n_features`."""
        return self._census.n_groups <= self._places(n_features)

    def whole(self) -> DataFrame:
        """Return all candidates, with the same schema as `core`."""
        return self.candidates.select("sample", "width", "feature_id", "weights")

    def core(self, core_size: int) -> DataFrame:
        """Return each sample's top-priority groups: up to `core_size` features, but at least one full group."""
        priority_window = Window.partitionBy("sample").orderBy(
            F.desc("priority"), floor_divide("feature_id", self.group_size)
        )
        # Spark applies the rank filter in each partition before it shuffles by sample.
        ranked = self.candidates.withColumn(
            "rank", F.dense_rank().over(priority_window)
        )
        return ranked.where(f"rank <= {self._places(core_size)}").select(
            "sample", "width", "feature_id", "weights"
        )

    def _places(self, core_size: int) -> int:
        return max(1, core_size // self.group_size)

    @cached_property
    def _census(self) -> Row:
        """The total candidate count, and the maximum group and active group counts per sample."""
        groups = self.candidates.selectExpr("sample", "is_active", "1 AS size")
        if self.group_size > 1:
            by_group = self.candidates.groupBy(
                "sample", floor_divide("feature_id", self.group_size)
            )
            groups = by_group.agg(
                F.max("is_active").alias("is_active"), F.count("*").alias("size")
            )
        sample_counts = groups.groupBy("sample").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("n_groups"),
            F.count_if("is_active").alias("n_active"),
        )
        return sample_counts.selectExpr(
            "coalesce(sum(size), 0) AS n_features",
            "coalesce(max(n_groups), 0) AS n_groups",
            "coalesce(max(n_active), 0) AS n_active",
        ).first()
