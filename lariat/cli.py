"""Command-line interface. Run with `python -m lariat COMMAND ...` or through `spark-submit`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lariat import jobs
from lariat.functions.libsvm import MAX_FEATURE_INDEX
from lariat.sources.libsvm import read_libsvm_by_feature, validate_libsvm
from lariat.sources.model_store import load_model
from lariat.training.optimizer import DEFAULT_TOLERANCE
from lariat.training.penalties import ElasticNet
from lariat.training.runs import RunSettings
from lariat.training.schedule import Schedule


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    options = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("lariat").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    options.run(builder.getOrCreate(), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="lariat", description="Sparse linear regression on LIBSVM files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    defaults = RunSettings()

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        formatter = argparse.ArgumentDefaultsHelpFormatter
        cmd = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=formatter,
        )
        cmd.add_argument("--output", required=True, help="folder for the results")
        cmd.set_defaults(run=handler)
        return cmd

    train = add_command("train", _train)
    fit = add_command("fit", _fit)
    for cmd in (train, fit):
        cmd.add_argument("--train", required=True, help="training file, folder or glob")
        cmd.add_argument(
            "--reg-param",
            type=float,
            default=defaults.penalty.reg_param,
            help="penalty strength",
        )
        cmd.add_argument(
            "--l1-ratio",
            type=float,
            default=defaults.penalty.l1_ratio,
            help="1 is lasso, 0 is ridge",
        )
    train.add_argument(
        "--stored",
        action="store_true",
        help="--train is a folder written by the store command",
    )
    train.add_argument("--test", help="held-out file, folder or glob")
    train.add_argument(
        "--num-features",
        type=int,
        help="declared number of features, else those in training",
    )
    train.add_argument(
        "--num-blocks", type=int, default=defaults.num_blocks, help="feature blocks"
    )
    train.add_argument(
        "--rounds", type=int, default=defaults.rounds, help="rounds to run"
    )
    train.add_argument(
        "--local-fraction",
        type=float,
        default=defaults.schedule.local_fraction,
        help="steps per round and feature",
    )
    train.add_argument(
        "--order",
        choices=["random", "cyclic"],
        default=defaults.schedule.order,
        help="order of steps",
    )
    train.add_argument(
        "--damping",
        choices=["blocks", "rows"],
        default=defaults.damping,
        help="use rows with very many blocks",
    )
    train.add_argument(
        "--seed",
        type=int,
        default=defaults.schedule.seed,
        help="seed of the random order",
    )
    train.add_argument(
        "--trace-every",
        type=int,
        default=defaults.trace_every,
        help="trace period; 0 turns it off",
    )
    fit.add_argument(
        "--tolerance",
        type=float,
        default=DEFAULT_TOLERANCE,
        help="relative gap at which to stop",
    )

    store = add_command("store", _store)
    store.add_argument("--train", required=True, help="training file, folder or glob")
    store.add_argument(
        "--num-blocks", type=int, default=defaults.num_blocks, help="feature blocks"
    )

    score = add_command("score", _score)
    score.add_argument("--model", required=True, help="model folder")
    score.add_argument("--input", required=True, help="file, folder or glob to score")

    validate = add_command("validate", _validate)
    validate.add_argument(
        "--train", required=True, help="training file, folder or glob"
    )
    validate.add_argument("--test", help="held-out file, folder or glob")
    validate.add_argument(
        "--num-features",
        type=int,
        default=MAX_FEATURE_INDEX,
        help="declared number of features",
    )
    return parser


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train for a set number of rounds, tracing the objective and the test error."""
    settings = RunSettings(
        ElasticNet(options.reg_param, options.l1_ratio),
        options.num_blocks,
        options.rounds,
        Schedule(
            options.local_fraction, options.order, options.seed, options.num_features
        ),
        options.trace_every,
        options.damping,
    )
    job = jobs.train_on_stored_matrix if options.stored else jobs.train_and_evaluate
    trace_df = job(spark, options.train, options.output, settings, options.test)
    trace_df.orderBy("round").show(len(settings.traced_rounds))


def _fit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train until the model is provably near the optimum."""
    penalty = ElasticNet(options.reg_param, options.l1_ratio)
    model = jobs.train_libsvm_model(
        spark, options.train, options.output, penalty, options.tolerance
    )
    for name, value in model.settings.items():
        print(f"{name}: {value}")


def _store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse files once into a matrix stored by feature block, for any number of training runs."""
    read_libsvm_by_feature(spark, options.train, options.output, options.num_blocks)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score files with a stored model."""
    jobs.score_libsvm(
        spark, load_model(spark, options.model), options.input, options.output
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count usable and broken lines per file."""
    paths = {
        name: path
        for name, path in (("train", options.train), ("test", options.test))
        if path
    }
    validate_libsvm(spark, paths, options.output, options.num_features).orderBy(
        "n_malformed", ascending=False
    ).show()
