"""A keyed Parquet table with atomic, idempotent writes, so interrupted jobs can be retried safely.

Each version is a directory holding either a full snapshot or a delta of the changed keys. A version
is committed once its marker file exists, so readers never see partial writes, and writing an
already committed version is a no-op. Files are never deleted: directories older than the latest
snapshot can be expired by the storage system's retention policy.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lariat.operators.joins import lookup_join
from lariat.workspace import hadoop_path, create_small_dataframe, union_all

_WHOLE, _CHANGES = "whole", "changes"
_COMMIT_MARKER_PATTERN = re.compile(
    rf"/_complete/v_(-?\d+)_({_WHOLE}|{_CHANGES})_(\w+)"
)


class Version(NamedTuple):
    """A write attempt for a version. Each attempt has its own directory, so attempts never overwrite each other."""

    number: int
    kind: str
    attempt: str

    @property
    def name(self) -> str:
        return f"v_{self.number}_{self.kind}_{self.attempt}"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table at `path` with the given `schema`, upserted on `keys`.

    A key may have several rows, which are replaced together. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    rewrite_after: int = 16

    def latest(self) -> int | None:
        """Return the latest committed version number, or None if there are no commits."""
        return max((version.number for version in self._versions()), default=None)

    def next_version(self) -> int:
        """Return the version number for the next commit, starting at 0."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def has(self, version: int) -> bool:
        """Return whether `version` or a later version has been committed."""
        latest = self.latest()
        return latest is not None and latest >= version

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a version (the latest by default). The result is empty before the first commit."""
        snapshot, deltas = self._needed(as_of)
        rows = self._scan(snapshot)
        if deltas:
            delta_rows = self._scan(deltas)
            latest_versions = delta_rows.groupBy(*self.keys).agg(
                F.max("_version").alias("_newest")
            )
            rows = lookup_join(
                rows.unionByName(delta_rows),
                latest_versions,
                self.keys,
                "left",
                rows=delta_rows.count(),
            )
            is_current = F.col("_newest").isNull() | (
                F.col("_version") == F.col("_newest")
            )
            rows = rows.where(is_current & ~F.col("_deleted"))
        return rows.select(*self._scan([]).drop("_version", "_deleted").columns)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Commit `rows` as a full snapshot of the table."""
        if not self.has(version):
            self._write(rows.withColumn("_deleted", F.lit(False)), version, _WHOLE)

    def merge(
        self, rows: DataFrame, version: int, delete: DataFrame | None = None
    ) -> None:
        """Commit a version that upserts `rows` and deletes the keys in `delete`. A key in both is upserted.

        Only a delta is written until `rewrite_after` deltas have accumulated; the next merge then
        compacts the table into a new snapshot to limit read amplification.
        """
        if self.has(version):
            return
        snapshot, deltas = self._needed(None)
        if not snapshot:
            self.replace(rows, version)
        elif len(deltas) >= self.rewrite_after:
            changed_keys = union_all(
                df.select(*self.keys) for df in (rows, delete) if df is not None
            )
            self.replace(
                rows.unionByName(
                    lookup_join(self.read(), changed_keys.distinct(), self.keys, "anti")
                ),
                version,
            )
        else:
            delta_rows = rows.withColumn("_deleted", F.lit(False))
            if delete is not None:
                tombstones = delete.select(*self.keys, F.lit(True).alias("_deleted"))
                delta_rows = delta_rows.unionByName(
                    tombstones, allowMissingColumns=True
                )
            self._write(delta_rows, version, _CHANGES)

    def mark_complete(self, version: Version) -> None:
        """Finish a write by creating the commit marker, which makes the version visible to readers."""
        marker_path, fs = hadoop_path(
            self.spark, f"{self.path}/_complete/{version.name}"
        )
        fs.create(marker_path, False).close()

    def _write(self, rows: DataFrame, version_number: int, kind: str) -> None:
        version = Version(version_number, kind, uuid.uuid4().hex)
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self._scan([]).schema
        ]
        output_rows = rows.withColumn("_version", F.lit(version_number)).select(
            *typed_columns
        )
        output_rows.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{version.name}"
        )
        self.mark_complete(version)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = f"{self.schema}, _version long, _deleted boolean"
        rows = create_small_dataframe(self.spark, [], schema)
        for version in versions:
            rows = rows.unionByName(
                self.spark.read.schema(schema).parquet(f"{self.path}/{version.name}")
            )
        return rows

    def _needed(self, as_of: int | None) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot, if any, and the deltas after it, up to and including `as_of`."""
        snapshot, deltas = [], []
        for version in self._versions():
            if as_of is not None and version.number > as_of:
                break
            snapshot, deltas = (
                ([version], [])
                if version.kind == _WHOLE
                else (snapshot, [*deltas, version])
            )
        return snapshot, deltas

    def _versions(self) -> list[Version]:
        marker_dir, fs = hadoop_path(self.spark, f"{self.path}/_complete")
        if not fs.exists(marker_dir):
            return []
        # Long-running streams create many markers, so fetch them as one string to avoid a Py4J call per marker.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(marker_dir))
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            Version(int(number), kind, attempt)
            for number, kind, attempt in _COMMIT_MARKER_PATTERN.findall(listing)
        )
