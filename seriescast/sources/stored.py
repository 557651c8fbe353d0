"""Partitioned Parquet tables with atomic updates and no dependency on a table format.

An update writes its rows to a new directory and then commits a small manifest listing the
directories that make up the table. Readers see the previous version until the commit, so a failed
update is invisible and safe to retry. Rows are deduplicated by key at read time (merge-on-read), so
the cost of an update depends on its own size. Nothing is overwritten or deleted. Concurrent writers
are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from seriescast.filesystem import FileSystem
from seriescast.operators.keys import all_of, prefilter_by_broadcast, semi_join
from seriescast.workspace import repartition_for_sort

_PARTITION, _VERSION = "part", "_version"
# When a partition spans more directories than this, its newer ones are compacted.
_MAX_FOLDERS = 8


def month_partition_expr(date_col: str = "date") -> str:
    """Return SQL for monthly partitions (e.g. 202201), for tables updated mostly on recent dates."""
    return f"year(`{date_col}`) * 100 + month(`{date_col}`)"


def hash_partition_expr(keys: Sequence[str], num_buckets: int) -> str:
    """Return SQL for hash buckets, keeping key values out of paths, where they might be altered."""
    return f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {num_buckets:d})"


class _Manifest(NamedTuple):
    """Metadata for one table version. Each partition's ``folders`` are ordered oldest to newest."""

    layout: str
    schema: dict | None
    folders: dict[int, list[str]]
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()

    def folders_of(self, partitions: Collection[int]) -> list[str]:
        return [
            folder
            for partition in sorted(partitions)
            for folder in self.folders.get(partition, ())
        ]


class StoredTable:
    """A versioned Parquet table at ``path``, with rows sorted within each file.

    ``partition_expr`` is a SQL expression for a row's integer partition. It is saved in the
    manifest, and an existing table keeps its saved expression until it is fully replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.sort_by = sort_by
        self._layout = partition_expr
        self._files = FileSystem(spark, path)
        versions = filter(str.isdigit, self._files.names(f"{path}/versions"))
        self._version = max(map(int, versions), default=0)

    def version(self) -> int:
        """Return the latest committed version number, or 0 if the table does not exist."""
        while self._files.exists(f"{self.path}/versions/{self._version + 1}"):
            self._version += 1
        return self._version

    def layout(self) -> str:
        return self._listing().layout

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.version():
            self._publish(1, _Manifest(self._layout, schema.jsonValue(), {}))

    def partitions(self) -> set[int]:
        """Return the non-empty partitions."""
        return set(self._listing().folders)

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the partitions that ``rows`` belong to: at most one per month or bucket."""
        return {row[0] for row in rows.selectExpr(self.layout()).distinct().collect()}

    def read(
        self,
        partitions: Collection[int] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current version, optionally restricted to ``partitions``.

        ``matching`` holds a subset of the key columns and is semi-joined before deduplication.
        """
        manifest = self._listing()
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        compacted_folders, uncompacted_folders = [], []
        for partition, folders in manifest.folders.items():
            if partitions is None or partition in partitions:
                (uncompacted_folders if len(folders) > 1 else compacted_folders).extend(
                    folders
                )
        df = self._scan(manifest, compacted_folders, matching)
        if uncompacted_folders:
            n_rows = self._scan(manifest, uncompacted_folders).count()
            raw_df = self._scan(manifest, uncompacted_folders, matching)
            df = df.union(
                _keep_latest_rows(
                    repartition_for_sort(raw_df, n_rows, *manifest.keys), manifest
                )
            )
        return df.drop(_VERSION)

    def read_unsettled(self, partitions: Collection[int]) -> DataFrame:
        """Read ``partitions`` without deduplicating: no shuffle, but superseded rows may appear."""
        manifest = self._listing()
        return self._scan(manifest, manifest.folders_of(partitions)).drop(_VERSION)

    def read_groups(self, group_keys: DataFrame) -> DataFrame:
        """Read the requested groups, and possibly other complete groups, in at most one shuffle.

        ``group_keys`` holds a subset of the key columns, which must determine the partition. When
        deduplication is needed, each group is co-located in one task and can be aggregated there.
        """
        manifest = self._listing()
        partitions = self.partitions_of(group_keys)
        folders = manifest.folders_of(partitions)
        raw_df = self._scan(manifest, folders)
        df = prefilter_by_broadcast(raw_df, group_keys)
        if len(folders) > len(partitions & manifest.folders.keys()):
            df = _keep_latest_rows(
                repartition_for_sort(df, raw_df.count(), *group_keys.columns), manifest
            )
        return df.drop(_VERSION)

    def lookup(self, **values) -> DataFrame:
        """Return the rows with the given column values, which must determine the partition."""
        dtypes = dict(self.read(partitions=()).dtypes)
        literals = {
            name: lit(value).cast(dtypes[name]) for name, value in values.items()
        }
        df = self.read(self.partitions_of(self.spark.range(1).withColumns(literals)))
        return df.where(all_of(col(name) == value for name, value in literals.items()))

    def replace(
        self, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Replace the whole table, or only ``partitions``, with ``rows``."""
        version = self.version() + 1
        manifest = (
            _Manifest(self._layout, None, {}) if partitions is None else self._listing()
        )
        retained = {
            part: paths
            for part, paths in manifest.folders.items()
            if part not in partitions
        }
        written = self._write(rows.withColumn(_VERSION, lit(version)), manifest)
        if retained.keys() & written.keys():
            raise ValueError(
                "Some rows lie outside the partitions that they are to replace"
            )
        folders = retained | {
            partition: [folder] for partition, folder in written.items()
        }
        self._publish(
            version, manifest._replace(schema=rows.schema.jsonValue(), folders=folders)
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by ``keys``. The keys must determine the partition.

        For each key, readers get the row with the highest ``precedence`` values, with ties broken
        by the latest version. Disable ``rebalance`` to skip the shuffle when the input is already
        evenly distributed across tasks. Returns ``rows`` as read back from storage.
        """
        version = self.version() + 1
        manifest = self._listing()._replace(keys=keys, precedence=precedence)
        manifest = manifest._replace(schema=manifest.schema or rows.schema.jsonValue())
        written = self._write(
            rows.withColumn(_VERSION, lit(version)), manifest, rebalance
        )
        for partition, folder in written.items():
            manifest.folders.setdefault(partition, []).append(folder)
        self._compact(manifest)
        self._publish(version, manifest)
        return self._scan(manifest, written.values()).drop(_VERSION)

    def superseded(self) -> list[str]:
        """List directories the current version does not reference, to be expired between updates."""
        in_use = {
            folder for folders in self._listing().folders.values() for folder in folders
        }
        return [
            f"{self.path}/{folder}"
            for write_id in self._files.names(f"{self.path}/data")
            for folder in self._partition_folders(f"data/{write_id}").values()
            if folder not in in_use
        ]

    def _compact(self, manifest: _Manifest) -> None:
        """Compact partitions that span too many directories.

        Merging starts at the first directory no larger than all newer ones combined, so large
        directories are rarely rewritten.
        """
        to_compact = []
        for folders in manifest.folders.values():
            if len(folders) > _MAX_FOLDERS:
                sizes = [
                    self._files.size(f"{self.path}/{folder}") for folder in folders
                ]
                start = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    -2,
                )
                to_compact += folders[start:]
                del folders[start:]
        if to_compact:
            df = _keep_latest_rows(self._scan(manifest, to_compact), manifest)
            for partition, folder in self._write(df, manifest).items():
                manifest.folders[partition].append(folder)

    def _listing(self) -> _Manifest:
        if not self.version():
            return _Manifest(self._layout, None, {})
        fields = json.loads(
            self._files.read_text(f"{self.path}/versions/{self._version}")
        )
        folders = {
            int(partition): names for partition, names in fields.pop("folders").items()
        }
        return _Manifest(folders=folders, **fields)

    def _scan(
        self,
        manifest: _Manifest,
        folders: Iterable[str],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_VERSION, "integer")
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_cols)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if matching is None else semi_join(df, matching, matching.columns)

    def _write(
        self, rows: DataFrame, manifest: _Manifest, rebalance: bool = True
    ) -> dict[int, str]:
        folder = f"data/{uuid.uuid4().hex}"
        rows = rows.withColumn(_PARTITION, expr(manifest.layout))
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        (
            (rows.hint("rebalance", _PARTITION) if rebalance else rows)
            .sortWithinPartitions(_PARTITION, *self.sort_by)
            .write.partitionBy(_PARTITION)
            .parquet(f"{self.path}/{folder}")
        )
        return self._partition_folders(folder)

    def _partition_folders(self, folder: str) -> dict[int, str]:
        return {
            int(name.split("=")[1]): f"{folder}/{name}"
            for name in self._files.names(f"{self.path}/{folder}")
            if name.startswith(f"{_PARTITION}=")
        }

    def _publish(self, version: int, manifest: _Manifest) -> None:
        staging_path = f"{self.path}/versions/draft-{uuid.uuid4().hex}"
        self._files.write_text(staging_path, json.dumps(manifest._asdict()))
        self._files.move(staging_path, f"{self.path}/versions/{version}")


def _keep_latest_rows(rows: DataFrame, manifest: _Manifest) -> DataFrame:
    sort_cols = [desc(name) for name in (*manifest.precedence, _VERSION)]
    rank = row_number().over(Window.partitionBy(*manifest.keys).orderBy(*sort_cols))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
