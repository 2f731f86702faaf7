"""Task-local representation of a row shard, and model evaluation on its examples."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from lariat.training.arrays import sizes_to_offsets, sum_by_key, to_list_array
from lariat.training.losses import Loss

# Per-model metrics: means over the training examples, followed by the sum of squared errors on the test examples.
TOTAL_COLUMNS = ("loss", "null_loss", "score_dot", "sq_residual", "test_sq_error")

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shard:
    """A subset of complete examples, stored in sparse column-major format.

    Attributes:
        shard: the shard id.
        sample: the id of the independently fitted set of examples that the shard belongs to. A sample's shard
            ids start at this value.
        width: the number of shards in the sample.
        fold_sizes: the number of examples in each fold of the sample.
        labels: the label of each example.
        folds: the fold of each example.
        feature_ids: the features with at least one cell in this shard, in ascending order.
        counts: the number of cells per feature.
        rows: the row index of each cell, grouped by feature.
        values: the value of each cell.
        row_ids: the id of each example, if the shard was packed with row ids.
    """

    shard: int
    sample: int
    width: int
    fold_sizes: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    feature_ids: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    row_ids: np.ndarray | None = None

    def only(self, feature_ids: np.ndarray) -> "Shard":
        """Return a shard with the same examples, restricted to `feature_ids`."""
        if len(feature_ids) == len(self.feature_ids):
            return self
        is_selected = self.spread(feature_ids, np.ones(len(feature_ids), bool))
        cells = np.flatnonzero(self.per_cell(is_selected))
        features = {
            "feature_ids": self.feature_ids[is_selected],
            "counts": self.counts[is_selected],
        }
        return replace(
            self, rows=self.rows[cells], values=self.values[cells], **features
        )

    def spread(self, feature_ids: np.ndarray, feature_values: np.ndarray) -> np.ndarray:
        """Scatter the values for `feature_ids` into a zero-filled array over all of the shard's features."""
        dense = np.zeros(
            (len(self.feature_ids), *feature_values.shape[1:]), feature_values.dtype
        )
        dense[np.searchsorted(self.feature_ids, feature_ids)] = feature_values
        return dense

    def per_cell(self, feature_values: np.ndarray) -> np.ndarray:
        """Repeat each feature's value once for each of its cells."""
        return np.repeat(feature_values, self.counts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each example with the weights."""
        return sum_by_key(
            self.rows, self.values * self.per_cell(weights), len(self.labels)
        )

    def column_sums(self, cell_factors: np.ndarray) -> np.ndarray:
        """Sum the cell values of each feature, weighted by `cell_factors`."""
        return np.add.reduceat(
            self.values * cell_factors, sizes_to_offsets(self.counts)[:-1]
        )

    def hashed_parts(self, group_size: int, n_parts: int) -> np.ndarray:
        """Hash-partition the features across the sample's first `n_parts` ids, keeping each group in one partition."""
        hashes = (self.feature_ids // group_size).astype(
            np.uint64
        ) * _GOLDEN_RATIO_64 >> np.uint64(32)
        return self.sample + hashes.astype(np.int64) % n_parts


@dataclass(frozen=True)
class Destinations:
    """Mapping from a shard's features to their destination partitions.

    Attributes:
        shard: the source shard id.
        parts: the distinct partition ids, in ascending order. A shard without cells still sends to one partition.
        of_feature: for each feature in the shard, the index of its partition in `parts`.
    """

    shard: int
    parts: np.ndarray
    of_feature: np.ndarray

    @classmethod
    def of(cls, shard: Shard, part_ids: np.ndarray) -> "Destinations":
        """Group a shard's features by partition, given the partition id of each feature."""
        parts, part_indices = np.unique(part_ids, return_inverse=True)
        return cls(
            shard.shard, parts if len(parts) else np.array([shard.sample]), part_indices
        )

    def addresses(self) -> dict[str, np.ndarray]:
        """Return the `part` and `shard` columns, with one row per partition."""
        return {"part": self.parts, **self.to_all(shard=self.shard)}

    def to_all(
        self, **fields: int | np.ndarray
    ) -> dict[str, np.ndarray | pa.ListArray]:
        """Build columns that replicate the given scalars or arrays for every partition."""
        replicated = {
            name: np.repeat([value], len(self.parts), axis=0)
            for name, value in fields.items()
        }
        return {
            name: rows if rows.ndim == 1 else to_list_array(rows)
            for name, rows in replicated.items()
        }

    def split(
        self, feature_indices: np.ndarray | slice, **fields: np.ndarray
    ) -> dict[str, pa.ListArray]:
        """Group each field's values into one list per partition. `feature_indices` gives each value's feature."""
        part_indices = self.of_feature[feature_indices]
        order = np.argsort(part_indices, kind="stable")
        sizes = np.bincount(part_indices, minlength=len(self.parts))
        return {
            name: to_list_array(values[order], sizes) for name, values in fields.items()
        }


@dataclass(frozen=True)
class DataFit:
    """The loss function for a set of models, with train and test masks indexed by model and fold."""

    loss: Loss
    uses_fold: np.ndarray
    tests_fold: np.ndarray

    @property
    def n_models(self) -> int:
        """The number of models."""
        return len(self.uses_fold)

    def fold_factors(self, fold_sizes: np.ndarray) -> np.ndarray:
        """Return, per model and fold, the multiplier of the fold's `A'A` in the curvature bound of the mean loss."""
        return (
            self.loss.smoothness
            * self.uses_fold
            / np.maximum(1, self.uses_fold @ fold_sizes)[:, None]
        )

    def evaluate(
        self, shard: Shard, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a shard's contribution to the negative gradients of the mean loss and to the `TOTAL_COLUMNS`.

        The gradients are indexed by feature and model, and the totals by model.
        """
        neg_gradients = np.empty(weights.shape)
        totals = np.empty((self.n_models, len(TOTAL_COLUMNS)))
        for model, uses_fold in enumerate(self.uses_fold):
            is_train = uses_fold[shard.folds]
            n_train = max(1, shard.fold_sizes @ uses_fold)
            scores = shard.scores(weights[:, model])
            residuals = self.loss.residuals(shard.labels, scores) * is_train
            neg_gradients[:, model] = (
                shard.column_sums(residuals.take(shard.rows)) / n_train
            )
            labels = shard.labels[is_train]
            totals[model] = (
                self.loss.total(labels, scores[is_train]) / n_train,
                self.loss.total(labels, np.zeros(len(labels))) / n_train,
                scores @ residuals / n_train,
                residuals @ residuals / n_train,
                np.square(shard.labels - scores) @ self.tests_fold[model, shard.folds],
            )
        return neg_gradients, totals
