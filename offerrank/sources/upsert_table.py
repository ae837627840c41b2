"""A merge-on-read Parquet table that supports upserts by key without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.sources.files import (
    glob_paths,
    register_new_dir,
    safe_overwrite_writer,
    delete_if_owned,
    write_text,
)


@dataclass(frozen=True)
class UpsertTable:
    """A table stored as versioned directories under ``path``, each a full snapshot or a change set of upserted rows.

    A version becomes visible only once its commit marker is written, so an interrupted write leaves the table
    unchanged. An upsert writes only its own rows; after ``max_change_sets`` upserts, the table is compacted into a new
    snapshot. Concurrent writers are not supported.

    The last ``kept_snapshots`` snapshots and their change sets are retained for in-flight readers. A job deletes the
    older versions that it wrote itself, which bounds storage for long-running streams; ``expired_folders`` lists the
    rest.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    max_change_sets: int = 16
    kept_snapshots: int = 3

    def exists(self) -> bool:
        return bool(self._marked("_COMMITTED"))

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with any later change sets."""
        snapshot, change_sets = self._current_versions()
        snapshot_df = self._read_versions(snapshot).drop("version")
        if not change_sets:
            return snapshot_df
        changes_df = self._read_versions(change_sets)
        latest_df = changes_df.drop("version")
        if len(change_sets) > 1:
            value_cols = [name for name in snapshot_df.columns if name not in self.keys]
            latest_df = changes_df.groupBy(*self.keys).agg(
                F.max_by(F.struct(*value_cols), "version").alias("newest")
            )
            latest_df = latest_df.select(*self.keys, "newest.*")
        if not snapshot:
            return latest_df.select(*snapshot_df.columns)
        # Both join sides are plain scans, so AQE can split partitions with skewed snapshot keys.
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.keys), list(self.keys), "left_anti"
        )
        return unchanged_df.unionByName(latest_df).select(*snapshot_df.columns)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Duplicate keys are allowed."""
        self._commit(df, is_snapshot=True)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and return its rows as written.

        Keys in ``df`` must be unique and non-null. Each row replaces all existing rows with the same key.
        """
        written_df = self._commit(df, is_snapshot=False)
        if len(self._current_versions()[1]) >= self.max_change_sets:
            self.replace(self.read())
        return written_df

    def expired_folders(self) -> list[str]:
        """Return the version directories that precede the oldest retained snapshot."""
        versions, snapshots = self._versions()
        if len(snapshots) < self.kept_snapshots:
            return []
        return [
            self._folder(version)
            for version in versions
            if version < snapshots[-self.kept_snapshots]
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _marked(self, marker: str) -> set[int]:
        paths = glob_paths(self.spark, self.path, f"version=*/{marker}")
        return {
            int(path.removesuffix(f"/{marker}").rpartition("=")[2]) for path in paths
        }

    def _versions(self) -> tuple[list[int], list[int]]:
        """Return all committed versions and the subset that are snapshots, both in ascending order."""
        committed = self._marked("_COMMITTED")
        return sorted(committed), sorted(committed & self._marked("_SNAPSHOT"))

    def _commit(self, df: DataFrame, is_snapshot: bool) -> DataFrame:
        version_dir = self._folder(max(self._marked("_COMMITTED"), default=-1) + 1)
        register_new_dir(self.spark, version_dir)
        safe_overwrite_writer(df, version_dir).save(format="parquet")
        if is_snapshot:
            write_text(self.spark, f"{version_dir}/_SNAPSHOT", "")
        write_text(self.spark, f"{version_dir}/_COMMITTED", "")
        for expired_dir in self.expired_folders() if is_snapshot else []:
            delete_if_owned(self.spark, expired_dir)
        return self.spark.read.schema(self.schema).parquet(version_dir)

    def _current_versions(self) -> tuple[Sequence[int], Sequence[int]]:
        """Return the versions of the latest snapshot, if any, and of the change sets after it."""
        versions, snapshots = self._versions()
        return snapshots[-1:], [
            version for version in versions if version > max(snapshots, default=-1)
        ]

    def _read_versions(self, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return (reader.option("basePath", self.path) if versions else reader).parquet(
            *map(self._folder, versions)
        )
