"""Utilities for managing the shared scratch directory and persisting intermediate results.

Everything is stored under `spark.checkpoint.dir`, so results survive executor loss.
"""

import io
import posixpath
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Matches data files, partition directories, checksums and commit markers in an output directory.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,.*.crc,.spark-staging-*,_*}"

_contexts_with_package = weakref.WeakSet()
_scoped_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost scope"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lariat-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/lariat/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a temporary path, deleted when the enclosing `scratch_scope` exits, or otherwise on application exit."""
    scratch_dir = new_folder(spark, purpose)
    fs_path, fs = hadoop_path(spark, scratch_dir)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    _scoped_folders.get([]).append(scratch_dir)
    return f"{scratch_dir}/data"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this block on exit. DataFrames backed by them become unreadable."""
    scratch_dirs = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            fs_path, fs = hadoop_path(spark, scratch_dir)
            fs.delete(fs_path, True)
            fs.cancelDeleteOnExit(fs_path)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `Path` and `FileSystem` for a path."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path, fs_path.getFileSystem(spark._jsc.hadoopConfiguration())


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors. If it was loaded from an archive, Spark has already distributed it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path, fs = hadoop_path(spark, f"{new_folder(spark, package_dir.name)}.zip")
    with closing(fs.create(zip_path, False)) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(fs.makeQualified(zip_path).toUri().toString())
    _contexts_with_package.add(sc)


def pin(table: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def checkpoint_with_count(table: DataFrame) -> tuple[DataFrame, int]:
    """Return a checkpointed DataFrame and its row count, observed during the write to avoid a second pass."""
    observation = Observation()
    checkpointed = pin(table.observe(observation, F.count("*").alias("rows")))
    return checkpointed, observation.get["rows"]


def pin_columns(
    table: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise a large DataFrame as Parquet in a `scratch_folder`, allowing column and partition pruning."""
    return save(table, scratch_folder(table.sparkSession, purpose), partition_by)


def save(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame as Parquet, replacing any previous output via `staged_output`, and read it back."""
    with staged_output(table.sparkSession, path) as target:
        table.write.partitionBy(*partition_by).parquet(target)
    return (
        table.sparkSession.read.schema(table.schema)
        .parquet(path)
        .select(*table.columns)
    )


@contextmanager
def staged_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to. The output is available at `path` once the `with` block exits.

    Nothing is deleted. Any previous output stays in place until the new one is complete, and is then moved to
    the sibling directory `_replaced`, which Spark readers ignore. Raises `FileExistsError` if `path` contains
    anything other than Spark output, so a mistyped path never displaces unrelated files.
    """
    output_path, fs = hadoop_path(spark, path)
    if not fs.exists(output_path):
        yield path
        return
    if not fs.getFileStatus(output_path).isDirectory() or _holds_foreign_files(
        spark, path
    ):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")
    parent = output_path.getParent().toString()
    attempt_id = uuid.uuid4().hex
    staging_path, _ = hadoop_path(
        spark, posixpath.join(parent, f"_incoming-{attempt_id}")
    )
    backup_path, _ = hadoop_path(
        spark,
        posixpath.join(parent, "_replaced", f"{output_path.getName()}-{attempt_id}"),
    )
    yield staging_path.toString()
    fs.mkdirs(backup_path.getParent())
    for source, target in ((output_path, backup_path), (staging_path, output_path)):
        if not fs.rename(source, target):
            raise OSError(f"could not move {source.toString()} to {target.toString()}")
    spark.catalog.refreshByPath(path)


def _holds_foreign_files(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has entries that are not Spark output. Only counts are fetched from the JVM."""
    fs_path, fs = hadoop_path(spark, directory)
    spark_output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_SPARK_OUTPUT_GLOB)
    return len(fs.listStatus(fs_path, spark_output_filter)) < len(
        fs.listStatus(fs_path)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or totals, that Spark can join without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(tables: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With `allow_missing`, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), tables)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
