"""Single-machine reference implementations of the training algorithms, which share no code with the library."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from lariat.plans.sql import LINES_CTE, LIVE_CTE, MATRIX_CTE, MODELS_CTE
from tests.support import run_sql


@dataclass(frozen=True)
class Data:
    """An in-memory dataset in sparse COO format. `rows` and `columns` index into `row_ids` and `feature_ids`."""

    row_ids: np.ndarray
    labels: np.ndarray
    groups: np.ndarray
    feature_ids: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_sql(
        cls, data_dir: str, ctes: str, labels_query: str, cells_query: str
    ) -> "Data":
        """Load a dataset from a `row_id, label, group` query and a `row_id, feature_id, value` query."""
        row_ids, labels, groups = run_sql(
            data_dir, f"WITH {ctes} {labels_query} ORDER BY 1"
        ).columns
        cell_row_ids, features, values = (
            column.to_numpy()
            for column in run_sql(data_dir, f"WITH {ctes} {cells_query}").columns
        )
        has_label = np.isin(cell_row_ids, row_ids)
        feature_ids, columns = np.unique(features[has_label], return_inverse=True)
        rows = np.searchsorted(row_ids, cell_row_ids[has_label])
        groups = np.array(groups.to_pylist(), dtype=object)
        return cls(
            row_ids.to_numpy(),
            labels.to_numpy(),
            groups,
            feature_ids,
            rows,
            columns,
            values[has_label],
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray, labels: np.ndarray) -> "Data":
        row_ids, feature_ids = (np.arange(size) for size in matrix.shape)
        return cls(
            row_ids,
            labels,
            row_ids,
            feature_ids,
            *np.nonzero(matrix),
            matrix[matrix != 0],
        )

    @property
    def n(self) -> int:
        return len(self.labels)

    def where(self, row_mask: np.ndarray) -> "Data":
        """Filter the examples by a boolean mask, keeping all features."""
        cell_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[cell_mask]]
        examples = (
            self.row_ids[row_mask],
            self.labels[row_mask],
            self.groups[row_mask],
        )
        return Data(
            *examples,
            self.feature_ids,
            rows,
            self.columns[cell_mask],
            self.values[cell_mask],
        )

    def vector(self, weights) -> np.ndarray:
        """Convert `(feature_id, weight)` pairs to a dense vector."""
        weight_by_feature = dict(weights)
        return np.array(
            [
                weight_by_feature.get(feature, 0.0)
                for feature in self.feature_ids.tolist()
            ]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n)

    def correlate(self, row_values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                self.columns, self.values * row_values[self.rows], len(self.feature_ids)
            )
            / self.n
        )

    def sq_norms(self) -> np.ndarray:
        return np.bincount(self.columns, self.values**2, len(self.feature_ids))

    def pulls(self, weights: np.ndarray) -> np.ndarray:
        return self.correlate(self.labels - self.scores(weights))

    def rmse(self, weights: np.ndarray) -> float:
        return np.sqrt(np.mean((self.labels - self.scores(weights)) ** 2))

    def objective(
        self, weights: np.ndarray, reg_param: float, l1_ratio: float = 1.0
    ) -> float:
        penalty = (
            l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) * weights @ weights / 2
        )
        return self.rmse(weights) ** 2 / 2 + reg_param * penalty

    def dense(self, column_mask: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense matrix."""
        matrix = np.zeros((self.n, column_mask.sum()))
        cell_mask = column_mask[self.columns]
        matrix[
            self.rows[cell_mask], (np.cumsum(column_mask) - 1)[self.columns[cell_mask]]
        ] = self.values[cell_mask]
        return matrix


def load_training_matrix(data_dir: str) -> Data:
    return Data.from_sql(
        data_dir,
        MATRIX_CTE,
        "SELECT row_id, label, cohort FROM examples",
        "SELECT * FROM cells",
    )


def load_live_matrix(data_dir: str) -> Data:
    """Load the labelled live examples, grouped by week start date (Monday)."""
    labels_query = "SELECT row_id, label, date_trunc('week', event_time)::DATE FROM live WHERE label IS NOT NULL"
    return Data.from_sql(data_dir, LIVE_CTE, labels_query, "SELECT * FROM live_cells")


def load_libsvm_matrix(data_dir: str, dataset: str) -> Data:
    labels_query = f"SELECT row_id, label, file_name FROM line_examples WHERE dataset = '{dataset}'"
    cells_query = (
        f"SELECT row_id, feature_id, value FROM line_pairs WHERE dataset = '{dataset}'"
    )
    return Data.from_sql(data_dir, LINES_CTE, labels_query, cells_query)


def dense_matrix(data_dir: str) -> Data:
    elements_cte = """elements AS (
        SELECT vec_id, generate_subscripts(embedding, 1) - 1 AS place, unnest(embedding) AS x FROM embeddings)"""
    labels_query = (
        "SELECT vec_id, label::DOUBLE, 0 FROM embeddings WHERE label IS NOT NULL"
    )
    cells_query = "SELECT vec_id, place, if(isfinite(x), x, 0)::DOUBLE FROM elements"
    return Data.from_sql(data_dir, elements_cte, labels_query, cells_query)


def load_current_weights(data_dir: str) -> dict[int, float]:
    table = run_sql(data_dir, f"WITH {MODELS_CTE} SELECT * FROM current_weights")
    return dict(zip(*table.to_pydict().values(), strict=True))


def soft_threshold(values, threshold):
    return np.sign(values) * np.maximum(np.abs(values) - threshold, 0)


def largest_curvature(data: Data, steps: int = 100) -> float:
    """Estimate the largest eigenvalue of `A'A / n` by power iteration."""
    vector = np.random.default_rng(1).normal(size=len(data.feature_ids))
    for _ in range(steps):
        vector = data.correlate(
            data.scores(vector / max(np.linalg.norm(vector), 1e-300))
        )
    return np.linalg.norm(vector)


def run_proximal_gradient(
    data: Data, residual_fn, prox, steps: int = 4000
) -> np.ndarray:
    """Run accelerated proximal gradient descent on the full problem, with one step size for all features."""
    step_size = 0.95 / max(largest_curvature(data), 1e-12)
    weights = extrapolated = np.zeros(len(data.feature_ids))
    for step in range(steps):
        new_weights = prox(
            extrapolated
            + step_size * data.correlate(residual_fn(data.scores(extrapolated))),
            step_size,
        )
        if np.abs(new_weights - extrapolated).max(initial=0) < 1e-8 * step_size:
            return new_weights
        weights, extrapolated = new_weights, new_weights + step % 500 / (
            step % 500 + 3
        ) * (new_weights - weights)
    return weights


def solve_elastic_net(
    data: Data, reg_param: float, l1_ratio: float = 1.0
) -> np.ndarray:
    """Minimise the elastic net objective, rescaling columns so that differing scales do not slow convergence."""
    scale = 1 / np.sqrt(data.sq_norms() / data.n + 0.05)
    l1 = reg_param * l1_ratio * scale
    l2 = reg_param * (1 - l1_ratio) * scale**2
    scaled = replace(data, values=data.values * scale[data.columns])

    def prox(weights, step_size):
        return soft_threshold(weights, step_size * l1) / (1 + step_size * l2)

    return scale * run_proximal_gradient(
        scaled, lambda scores: data.labels - scores, prox
    )


def optimal_objective(data: Data, reg_param: float, l1_ratio: float = 1.0) -> float:
    return data.objective(
        solve_elastic_net(data, reg_param, l1_ratio), reg_param, l1_ratio
    )


def iter_block_rounds(
    data: Data,
    num_blocks: int,
    reg_param: float,
    l1_ratio: float = 1.0,
    steps: int | None = None,
    start=(),
    by_rows: bool = False,
) -> Iterator[np.ndarray]:
    """Yield the weights after each round of cyclic block coordinate descent, with one residual copy per block."""
    weights = data.vector(start)
    column_order = np.argsort(data.columns, kind="stable")
    cell_indices = np.split(
        column_order, np.cumsum(np.bincount(data.columns, minlength=len(weights)))[:-1]
    )
    nonempty_columns = np.unique(data.columns)
    blocks = [
        nonempty_columns[data.feature_ids[nonempty_columns] % num_blocks == block]
        for block in range(num_blocks)
    ]
    cycles = [itertools.cycle(block) for block in blocks]
    l1 = data.n * reg_param * l1_ratio
    l2 = data.n * reg_param * (1 - l1_ratio)
    blocks_per_row = sum(
        np.bincount(data.rows, np.isin(data.columns, block), data.n) > 0
        for block in blocks
    )
    damping = blocks_per_row if by_rows else np.full(data.n, num_blocks)
    while True:
        residuals = data.labels - data.scores(weights)
        for block, cycle in zip(blocks, cycles, strict=True):
            local_residuals = residuals.copy()
            for feature in itertools.islice(cycle, steps or len(block)):
                rows = data.rows[cell_indices[feature]]
                column = data.values[cell_indices[feature]]
                curvature = damping[rows] * column @ column
                target = column @ local_residuals[rows] + curvature * weights[feature]
                new_weight = (
                    soft_threshold(target, l1) / (curvature + l2) if curvature else 0.0
                )
                local_residuals[rows] -= (
                    damping[rows] * column * (new_weight - weights[feature])
                )
                weights[feature] = new_weight
        yield weights.copy()


def take_block_rounds(count: int, *args, **kwargs) -> list[np.ndarray]:
    return list(itertools.islice(iter_block_rounds(*args, **kwargs), count))
