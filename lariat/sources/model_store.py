"""Model persistence. Each model is a directory with its non-zero coefficients and a single-row settings table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lariat.sources.versioned import VersionedTable
from lariat.workspace import save

COEFFICIENTS_SCHEMA = "feature_id long, coefficient double"

Setting = bool | int | float | str


@dataclass(frozen=True)
class Model:
    """A model's coefficient table (`feature_id`, `coefficient`) and training settings."""

    coefficients: DataFrame
    settings: dict[str, Setting]


def save_model(
    coefficients: DataFrame, settings: Mapping[str, Setting | None], model_dir: str
) -> Model:
    """Write a model and return it as stored, omitting zero coefficients and settings that are None."""
    non_null_settings = {
        name: value for name, value in settings.items() if value is not None
    }
    nonzero_coefficients = coefficients.where(F.col("coefficient") != 0).select(
        "feature_id", "coefficient"
    )
    saved_coefficients = save(nonzero_coefficients, f"{model_dir}/coefficients")
    one_row = coefficients.sparkSession.range(0, 1, numPartitions=1)
    save(
        one_row.select(
            *[F.lit(value).alias(name) for name, value in non_null_settings.items()]
        ),
        f"{model_dir}/settings",
    )
    return Model(saved_coefficients, non_null_settings)


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Read a model written by `save_model`."""
    settings = spark.read.parquet(f"{model_dir}/settings").first().asDict()
    return Model(
        spark.read.schema(COEFFICIENTS_SCHEMA).parquet(f"{model_dir}/coefficients"),
        settings,
    )


def model_versions(spark: SparkSession, model_dir: str) -> VersionedTable:
    """Return the versioned table of a model's non-zero coefficients, keyed by `feature_id`."""
    return VersionedTable(spark, model_dir, COEFFICIENTS_SCHEMA, ["feature_id"])
