"""Versioned tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's built-in overwrite deletes the old files before writing the new ones, and a failed append leaves partial
data behind. Here every write goes to a new folder and is committed by a small version file that lists the table's
folders. An application deletes the files it wrote once no retained version references them. Files from earlier
applications are never deleted; ``unused_paths`` lists the paths that can be cleaned up.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fenceline.operators.joins import null_safe_join
from fenceline.sources import filesystem

# Upserts are merged on read; once there are this many upsert folders, they are compacted into one.
MAX_UPSERTS = 16

# The whole table is compacted once its upserts reach this fraction of the base data size in bytes.
REWRITE_AT_SHARE = 0.25

# Version retention: a reader's snapshot stays valid for this many subsequent commits.
KEPT_VERSIONS = 16


@dataclass(frozen=True)
class _TableVersion:
    file_format: str
    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    upsert_key: Sequence[str] = ()
    counted_through: str | None = None


@dataclass(frozen=True)
class Table:
    """A versioned table at ``location`` that supports one writer at a time.

    Readers need only the location. ``key`` lists the upsert key columns, which may contain nulls.
    ``file_format`` applies only when creating a table.
    """

    spark: SparkSession
    location: str
    key: Sequence[str] = ()
    file_format: str = "parquet"

    def exists(self) -> bool:
        return self._current().number > 0

    def read(self) -> DataFrame:
        """Return the current snapshot. The next ``KEPT_VERSIONS`` commits do not affect the returned DataFrame."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"There is no table at {self.location}.")
        base_df = self._scan(version, version.folders)
        if not version.upserts:
            return base_df
        upserts_df = self._newest_upserts(version)
        if not version.folders:
            return upserts_df
        upserted_keys = self._scan(version, version.upserts).select(*version.upsert_key)
        return null_safe_join(
            base_df, upserted_keys, version.upsert_key, "left_anti"
        ).unionByName(upserts_df)

    def ensure_columns(
        self, schema: StructType, starting_from: str | None = None
    ) -> None:
        """Create the table if it does not exist, or add any missing columns, which are null for existing rows.

        A new table is empty, or uses the files at ``starting_from`` as base data without copying or modifying them.
        """
        version = self._current()
        if not version.number:
            folders = (
                [filesystem.qualify_path(self.spark, starting_from)]
                if starting_from
                else []
            )
            self._commit(version, schema=schema.jsonValue(), folders=folders)
            return
        current_schema = StructType.fromJson(version.schema)
        if missing_fields := [
            field for field in schema if field.name not in current_schema.names
        ]:
            self._commit(
                version,
                schema=StructType([*current_schema, *missing_fields]).jsonValue(),
            )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        version = self._current()
        self._commit(
            version,
            schema=df.schema.jsonValue(),
            folders=[self._write(version, df)],
            upserts=[],
        )
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows. If the table has a key, the caller must ensure that the appended keys are new."""
        version, folder = self._write_more(df)
        self._commit(version, folders=[*version.folders, folder])

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. Only ``df`` is written, not the whole table."""
        self._upsert(df)

    def accumulate(
        self, ledger: Table, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally update this table to its initial totals plus ``aggregate_fn`` of the append-only ``ledger``.

        Every non-key column must be additive. Only unprocessed appends are read, and the high-water mark is
        committed atomically with the totals, so each append is counted exactly once across restarts.
        """
        ledger_version = ledger._current()
        last_processed = self._current().counted_through
        if last_processed and last_processed not in ledger_version.folders:
            raise ValueError(
                f"The ledger at {ledger.location} was rewritten, so its totals must be rebuilt."
            )
        pending_folders = (
            ledger_version.folders[ledger_version.folders.index(last_processed) + 1 :]
            if last_processed
            else ledger_version.folders
        )
        if not pending_folders:
            return
        totals = self.read()
        increments = aggregate_fn(
            ledger._scan(ledger_version, pending_folders)
        ).withColumn("_changed", F.lit(True))
        sums = [
            F.sum(name).alias(name) for name in totals.columns if name not in self.key
        ]
        updated_totals = (
            totals.unionByName(increments, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(*sums, F.bool_or("_changed").alias("_changed"))
            .filter("_changed")
        )
        self._upsert(updated_totals, counted_through=pending_folders[-1])

    def compact(self) -> None:
        """Rewrite the table as a single folder, so that readers have no upserts to apply."""
        self.replace(self.read())

    def folders(self) -> list[str]:
        """Return the data folders referenced by the current version."""
        version = self._current()
        return [self._path(folder) for folder in (*version.folders, *version.upserts)]

    def unused_paths(self) -> list[str]:
        """Return the folders and version files left behind by earlier versions and interrupted writes.

        Call this only when no writer is active: an in-progress write is indistinguishable from an interrupted one.
        """
        referenced_paths = {
            filesystem.qualify_path(self.spark, folder) for folder in self.folders()
        }
        unused_folders = [
            path
            for path in filesystem.glob_paths(self.spark, self._path("data-*"))
            if path not in referenced_paths
        ]
        return (
            unused_folders
            + filesystem.glob_paths(self.spark, self._version_file("*"))[:-1]
        )

    def _upsert(self, df: DataFrame, **changes) -> None:
        if not self.key:
            raise ValueError(f"The table at {self.location} needs a key for an upsert.")
        version, folder = self._write_more(df)
        if not (version.folders or version.upserts):
            self._commit(version, folders=[folder], **changes)
            return
        version = self._commit(
            version, upserts=[*version.upserts, folder], upsert_key=self.key, **changes
        )
        if self._size(version.upserts) >= REWRITE_AT_SHARE * self._size(
            version.folders
        ):
            self.compact()
        elif len(version.upserts) >= MAX_UPSERTS:
            self._commit(
                version, upserts=[self._write(version, self._newest_upserts(version))]
            )

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            filesystem.size(self.spark, self._path(folder)) for folder in folders
        )

    def _newest_upserts(self, version: _TableVersion) -> DataFrame:
        upsert_dfs = [self._scan(version, [folder]) for folder in version.upserts]
        if len(upsert_dfs) == 1:
            return upsert_dfs[0]
        combined_df = reduce(
            DataFrame.union,
            (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(upsert_dfs)),
        )
        # A key occurs at most once per upsert, so no window partition has more than MAX_UPSERTS rows.
        recency_rank = F.row_number().over(
            Window.partitionBy(*version.upsert_key).orderBy(F.desc("_layer"))
        )
        return (
            combined_df.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_layer", "_age")
        )

    def _path(self, folder: str) -> str:
        return folder if "/" in folder else f"{self.location}/{folder}"

    def _version_file(self, name: str) -> str:
        return f"{self.location}/_versions/{name}.json"

    def _scan(self, version: _TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [self._path(folder) for folder in folders]
        return self.spark.read.load(paths, version.file_format, schema)

    def _write(self, version: _TableVersion, df: DataFrame) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        filesystem.register_owned_path(self.spark, self._path(folder))
        df.write.save(self._path(folder), version.file_format)
        return folder

    def _write_more(self, df: DataFrame) -> tuple[_TableVersion, str]:
        """Cast ``df`` to the table schema and write it to a new folder. A new table takes its schema from ``df``."""
        version = self._current()
        if not version.number:
            version = dataclasses.replace(version, schema=df.schema.jsonValue())
        schema = StructType.fromJson(version.schema).toNullable()
        return version, self._write(
            version,
            df.select(*(df[field.name].cast(field.dataType) for field in schema)),
        )

    def _current(self) -> _TableVersion:
        return self._version("*") or _TableVersion(self.file_format)

    def _version(self, name: str) -> _TableVersion | None:
        path = filesystem.find_last_glob_match(self.spark, self._version_file(name))
        return path and _TableVersion(
            **json.loads(filesystem.read_text(self.spark, path))
        )

    def _commit(self, previous: _TableVersion, **changes) -> _TableVersion:
        version = dataclasses.replace(previous, number=previous.number + 1, **changes)
        path = self._version_file(f"{version.number:012d}")
        filesystem.create_text(
            self.spark, path, json.dumps(dataclasses.asdict(version))
        )
        if version.number > KEPT_VERSIONS + 1:
            self._expire(version.number - KEPT_VERSIONS - 1)
        return version

    def _expire(self, version_no: int) -> None:
        """Delete a version file and the folders the next version no longer references, if owned by this application."""
        expired = self._version(f"{version_no:012d}")
        successor = self._version(f"{version_no + 1:012d}")
        if expired and successor:
            for folder in {*expired.folders, *expired.upserts} - {
                *successor.folders,
                *successor.upserts,
            }:
                if "/" not in folder:
                    filesystem.remove_if_owned(self.spark, self._path(folder))
            filesystem.remove_if_owned(
                self.spark, self._version_file(f"{version_no:012d}")
            )
