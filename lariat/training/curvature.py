"""Compact, exact representation of the Gram matrix `A'A` for the columns `A` of one feature partition.

Off-diagonal terms come only from rows where both features have an entry, so few entries need to be
stored: an entry that is alone in its row contributes only to the diagonal, and rows containing only
frequent features are aggregated into a small dense Gram matrix. A feature present in every row
therefore costs no more than the rare features it co-occurs with.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from lariat.training.arrays import safe_divide, dense_rank, sum_by_key

_CHUNK_VALUES = 2**20
# Approximate cost of one scatter-add product relative to one dense product.
_DENSE_SPEEDUP = 300


@dataclass(frozen=True)
class Curvature:
    """The symmetric matrix `diag(diagonal) + C'C + gram`, where `C` is sparse.

    Attributes:
        diagonal: per-feature sum of squares of the entries not stored in `C`.
        counts: number of entries in `C` for each feature.
        rows: row index of each entry of `C`, ordered by feature.
        values: value of each entry of `C`.
        n_rows: number of rows in `C`.
        frequent: indices of the features covered by `gram`.
        gram: Gram matrix of those features over the rows not in `C`, with a zero diagonal.
    """

    diagonal: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    n_rows: int
    frequent: np.ndarray
    gram: np.ndarray

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Curvature":
        """Create a `Curvature` from a dense symmetric matrix."""
        size = len(matrix)
        diagonal = matrix.diagonal().copy()
        empty_sparse_fields = (
            np.zeros(size, np.intp),
            np.empty(0, np.intp),
            np.empty(0),
            0,
        )
        return cls(
            diagonal, *empty_sparse_fields, np.arange(size), matrix - np.diag(diagonal)
        )

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.diagonal)

    @cached_property
    def columns(self) -> np.ndarray:
        """The column index of each entry of `C`."""
        return np.repeat(np.arange(self.size), self.counts)

    @cached_property
    def sq_norms(self) -> np.ndarray:
        """The squared column norms, i.e. the diagonal of the full matrix."""
        return self.diagonal + sum_by_key(
            self.columns, np.square(self.values), self.size
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product."""
        product = self.diagonal * vector
        if self.n_rows:
            row_sums = sum_by_key(
                self.rows, self.values * vector[self.columns], self.n_rows
            )
            product += sum_by_key(
                self.columns, self.values * row_sums[self.rows], self.size
            )
        product[self.frequent] += self.gram @ vector[self.frequent]
        return product

    def as_matrix(self) -> np.ndarray:
        """Convert to a dense matrix. Only suitable for a small number of features."""
        matrix = np.diag(self.diagonal) + gram_matrix(
            self.rows, self.columns, self.values, self.size
        )
        matrix[np.ix_(self.frequent, self.frequent)] += self.gram
        return matrix

    def diagonal_bound(self) -> np.ndarray:
        """Return a diagonal upper bound on the matrix, a safe inverse step size under any feature scaling."""
        norms = np.sqrt(self.sq_norms)
        abs_curvature = replace(
            self, values=np.abs(self.values), gram=np.abs(self.gram)
        )
        return norms * abs_curvature.times(safe_divide(1.0, norms))


def gram_matrix(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_columns: int
) -> np.ndarray:
    """Compute `A'A` for a COO matrix with few columns, choosing the sparse or dense method by estimated cost."""
    order = np.argsort(rows)
    rows = dense_rank(rows[order])
    columns = columns[order]
    values = values[order]
    row_nnz = np.bincount(rows)
    is_sparse = _DENSE_SPEEDUP * (row_nnz @ row_nnz) <= len(row_nnz) * n_columns**2
    return (_sparse_gram if is_sparse else _dense_gram)(
        rows, columns, values, n_columns
    )


def _sparse_gram(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_columns: int
) -> np.ndarray:
    """Compute `A'A` by accumulating pairwise products within each row, one offset at a time."""
    pair_sums = np.zeros(n_columns**2)
    left_indices = np.arange(len(rows))
    offset = 1
    row_ends = np.cumsum(np.bincount(rows))[rows]
    while len(
        left_indices := left_indices[left_indices + offset < row_ends[left_indices]]
    ):
        right_indices = left_indices + offset
        np.add.at(
            pair_sums,
            columns[left_indices] * n_columns + columns[right_indices],
            values[left_indices] * values[right_indices],
        )
        offset += 1
    pair_sums = pair_sums.reshape(n_columns, n_columns)
    return (
        pair_sums
        + pair_sums.T
        + np.diag(sum_by_key(columns, np.square(values), n_columns))
    )


def _dense_gram(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_columns: int
) -> np.ndarray:
    """Compute `A'A` by dense multiplication, processing rows in chunks to bound memory use."""
    gram = np.zeros((n_columns, n_columns))
    n_rows = rows[-1] + 1
    rows_per_chunk = max(1, _CHUNK_VALUES // n_columns)
    for start_row in range(0, n_rows, rows_per_chunk):
        entries = slice(*np.searchsorted(rows, [start_row, start_row + rows_per_chunk]))
        chunk = np.zeros((min(rows_per_chunk, n_rows - start_row), n_columns))
        chunk[rows[entries] - start_row, columns[entries]] = values[entries]
        gram += chunk.T @ chunk
    return gram
