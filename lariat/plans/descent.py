"""Queries that run block coordinate descent round by round, for analysis and tuning."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lariat.operators.blocks import default_block_count
from lariat.sources.tables import Tables
from lariat.training import descent, tuning
from lariat.training.local_solvers import LocalSolver, proximal_gradient
from lariat.training.penalties import ElasticNet
from lariat.training.runs import RunSettings, train
from lariat.training.schedule import ONE_SWEEP, Schedule
from lariat.training.selection import holdout_split
from lariat.workspace import new_folder, save

LASSO = ElasticNet(reg_param=0.01, l1_ratio=1.0)


def block_descent_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one lasso round from the current model and return each block's coefficient and residual updates."""
    tables = Tables(spark, data_dir)
    matrix = tables.matrix()
    initial_weights = tables.models().current()
    return descent.block_descent_round(
        matrix,
        initial_weights,
        LASSO,
        default_block_count(matrix),
        smallest_change=1e-9,
    )


def training_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trace the objective and holdout error every 10 of 30 reproducible rounds. Only the saved trace has timings."""
    training, test = holdout_split(Tables(spark, data_dir).matrix())
    settings = RunSettings(
        LASSO,
        default_block_count(training),
        rounds=30,
        schedule=ONE_SWEEP,
        trace_every=10,
    )
    _, trace = train(training, settings, test)
    return save(trace, output or new_folder(spark, "trace")).drop("elapsed_ms")


def fit_with_custom_local_solver(
    spark: SparkSession, data_dir: str, solver: LocalSolver | None = None
) -> DataFrame:
    """Run 30 lasso rounds with `solver` in place of coordinate descent and return all coefficients.

    The default solver takes a few accelerated proximal gradient steps on each block's subproblem.
    """
    matrix = Tables(spark, data_dir).matrix()
    settings = RunSettings(
        LASSO, default_block_count(matrix), rounds=30, schedule=ONE_SWEEP, trace_every=0
    )
    model, _ = train(
        matrix, settings, solver=solver or partial(proximal_gradient, iterations=10)
    )
    return model.all_coefficients()


def block_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much per-round convergence slows when the block count is doubled and quadrupled."""
    matrix = Tables(spark, data_dir).matrix()
    min_blocks = default_block_count(matrix)
    return tuning.block_count_sweep(
        matrix, LASSO, [min_blocks, 2 * min_blocks, 4 * min_blocks], rounds=5
    )


def row_damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-round convergence at 1x and 16x the default block count, using per-row damping to limit the slowdown."""
    matrix = Tables(spark, data_dir).matrix()
    min_blocks = default_block_count(matrix)
    return tuning.block_count_sweep(
        matrix, LASSO, [min_blocks, 16 * min_blocks], rounds=5, damping="rows"
    )


def local_steps_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-round convergence with local step counts of 10%, 100% and 300% of the feature count."""
    matrix = Tables(spark, data_dir).matrix()
    runs = {
        percent: (LASSO, Schedule(Fraction(percent, 100), "cyclic"))
        for percent in (10, 100, 300)
    }
    sweep = tuning.compare_runs(matrix, default_block_count(matrix), runs, rounds=5)
    return sweep.withColumnRenamed("run", "local_percent")


def l1_ratio_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare convergence for ridge, elastic net and lasso, to estimate how many rounds each needs."""
    matrix = Tables(spark, data_dir).matrix()
    runs = {
        l1_ratio: (ElasticNet(0.01, l1_ratio), ONE_SWEEP)
        for l1_ratio in (0.0, 0.5, 1.0)
    }
    return tuning.compare_runs(
        matrix, default_block_count(matrix), runs, rounds=5
    ).withColumnRenamed("run", "l1_ratio")


def tune_solver_by_wall_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest block count and local fraction on this cluster to reach 95% of the possible lasso objective decrease."""
    matrix = Tables(spark, data_dir).matrix()
    target = tuning.target_objective(matrix, LASSO, progress=0.95)
    min_blocks = default_block_count(matrix)
    return tuning.tune_by_wall_time(
        matrix, LASSO, target, [min_blocks, 2 * min_blocks], local_fractions=[3.0, 1.0]
    )
