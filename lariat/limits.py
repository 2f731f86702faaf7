"""Size limits that control broadcasting and the amount of data per task.

Limits never drop or truncate data. When one is exceeded, the library switches to another execution strategy.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SETTINGS = {
    "broadcast_bytes": "spark.lariat.broadcastBytes",
    "cells_per_task": "spark.lariat.cellsPerTask",
    "cells_per_shard": "spark.lariat.cellsPerShard",
    "core_features": "spark.lariat.coreFeatures",
    "models_per_pass": "spark.lariat.modelsPerPass",
    "unscreened_cells": "spark.lariat.unscreenedCells",
}


@dataclass(frozen=True)
class Limits:
    """Effective size limits. Each can be overridden with its Spark config key in `SETTINGS`.

    Attributes:
        broadcast_bytes: Maximum size of a broadcast table, estimated from its row count and row width.
        cells_per_task: Number of matrix cells a task processes at a time.
        cells_per_shard: Number of matrix cells per row shard. Python holds many temporary arrays of this length.
        core_features: Number of features the optimizer solves for jointly, using their Gram matrix.
        models_per_pass: Number of models batched into one pass over the data.
        unscreened_cells: Maximum number of matrix cells for which block descent skips feature screening and
            exchanges all features, even those whose coefficients cannot change.
    """

    broadcast_bytes: int = 128 * 2**20
    cells_per_task: int = 4_000_000
    cells_per_shard: int = 500_000
    core_features: int = 512
    models_per_pass: int = 20
    unscreened_cells: int = 2_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from the session config, using defaults for unset keys."""
        overrides = {name: spark.conf.get(key, None) for name, key in SETTINGS.items()}
        return cls(
            **{
                name: int(value)
                for name, value in overrides.items()
                if value is not None
            }
        )
