"""Versioned table storage backed by immutable Parquet directories.

Parquet has no ``UPDATE``, and an overwrite that fails halfway loses the table. Each write therefore
goes to a new numbered directory and becomes visible only once it is committed to a manifest::

    <root>/rewards/000001-whole/                  overwrites the table
    <root>/rewards/000002-run_id-20260228020000/  overwrites the rows of that run
    <root>/geocode_cache/000003-added/            appends rows

A job can read a table while overwriting it, and a crash leaves the previous version readable.
This module never deletes table data: ``superseded`` lists the directories that a storage retention
policy may expire. Each table supports only one writer process at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import count
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from movemerit.sources.folders import Folder
from movemerit.sources.manifests import Manifest, Manifests, ManifestEntry
from movemerit.sources.schemas import SCHEMAS
from movemerit.sources.tables import CODEC

# Every other table must be adopted or written before it is read.
INITIALLY_EMPTY_TABLES = ("geocode_cache", "rewards", "run_log")

_PART_COLUMN = "stored_part"

Metadata = Mapping[str, Any]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


class Store:
    """A collection of named tables under one root directory.

    ``adopted`` tables are existing, read-only datasets that serve as initial table contents without
    being copied. Single-table writes return ``{"rows": count}`` plus any named aggregate metrics
    passed in, all observed during the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        adopted: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._adopted = dict(adopted or {})
        self._manifests = Manifests(self.folder)

    def names(self) -> list[str]:
        """Return the sorted names of all written or adopted tables."""
        return sorted(self._manifests.tables() | self._adopted.keys())

    def read(
        self,
        table: str,
        schema: str | None = None,
        partition_filter: Callable[[int], bool] | None = None,
    ) -> DataFrame:
        """Read the table's current rows. If ``schema`` is given, a missing table reads as empty.

        ``partition_filter`` is a partition pruning hint; non-matching rows may still be returned.
        """
        manifest = self._manifests.newest(table)
        slices = [entry for entry in manifest.writes if entry.column]
        scans = self._scans(
            (entry for entry in manifest.writes if not entry.column), partition_filter
        )
        if table in self._adopted and not manifest.hides_adopted:
            scans.insert(0, self._adopted[table])
        if slices:
            is_replaced = (
                F.col(slices[0].column)
                .cast("string")
                .isin([entry.value for entry in slices])
            )
            scans = [scan.filter(~is_replaced) for scan in scans] + self._scans(
                slices, partition_filter
            )
        if scans:
            return reduce(DataFrame.unionByName, scans)
        if schema or table in INITIALLY_EMPTY_TABLES:
            return create_empty_df(self.spark, schema or SCHEMAS[table])
        raise LookupError(f"the store at {self.folder.path} has no table {table!r}")

    def read_slice(self, table: str, column: str, value: object) -> DataFrame:
        """Read rows where ``column`` equals ``value``, listing only that slice's files if it exists."""
        for entry in self._manifests.newest(table).writes:
            if (entry.column, entry.value) == (column, str(value)):
                return self._scans([entry])[0]
        return self.read(table).filter(F.col(column) == value)

    def last_written(self, table: str) -> DataFrame:
        """Return the rows from the table's latest write."""
        return self._scans(self._manifests.newest(table).writes[-1:])[0]

    def facts(self, table: str) -> Metadata:
        """Return the metadata from the last full overwrite. Appends and slice writes clear it."""
        return self._manifests.newest(table).facts

    def revision(self, table: str) -> int:
        """Return the table's revision number, which starts at 0 and increases with every write."""
        return max(
            (entry.number for entry in self._manifests.newest(table).writes), default=0
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *metric_exprs: Column,
        facts: Metadata | None = None,
        part: Column | None = None,
    ) -> dict[str, Any]:
        """Overwrite the table, partitioning by the non-null integer expression ``part`` if given."""
        entry, metrics = self._write(table, "whole", rows, metric_exprs, part)
        self._commit_whole(table, entry, facts)
        return metrics

    def replace_routed(
        self,
        rows: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        facts: Metadata | None = None,
    ) -> dict[str, int]:
        """Overwrite multiple tables in a single pass over ``rows`` and return their row counts.

        ``target_table`` evaluates to each row's destination table, and ``columns_by_table`` lists
        the columns in each table's schema.
        """
        row_counts = Observation()
        count_exprs = (
            F.count_if(F.col(_PART_COLUMN) == table).alias(table)
            for table in columns_by_table
        )
        with self.folder.staging() as staging_dir:
            routed_df = rows.withColumn(_PART_COLUMN, target_table).observe(
                row_counts, *count_exprs
            )
            routed_df.write.partitionBy(_PART_COLUMN).parquet(
                self.folder.child(f"{staging_dir}/rows")
            )
            for table, columns in columns_by_table.items():
                entry = ManifestEntry(
                    self._new_folder(table, "whole"),
                    _get_schema_ddl(rows.select(*columns)),
                )
                partition_dir = f"{staging_dir}/rows/{_PART_COLUMN}={table}"
                if not row_counts.get[table]:
                    rows.select(*columns).limit(0).write.parquet(
                        self.folder.child(partition_dir)
                    )
                self.folder.rename(partition_dir, entry.folder)
                self._commit_whole(table, entry, facts)
        return row_counts.get

    def append(
        self, table: str, rows: DataFrame, *metric_exprs: Column
    ) -> dict[str, Any]:
        """Append rows atomically. Do not use on tables written with ``replace_slice``."""
        entry, metrics = self._write(table, "added", rows, metric_exprs)
        self._commit(table, entry, lambda _: False)
        return metrics

    def replace_slice(
        self,
        table: str,
        column: str,
        value: object,
        rows: DataFrame,
        *metric_exprs: Column,
        part: Column | None = None,
    ) -> dict[str, Any]:
        """Overwrite only the rows where ``column`` equals ``value``. Empty input clears the slice.

        A table must always be sliced by the same non-null column.
        """
        scope = f"{column}-{quote(str(value), safe='')}"
        entry, metrics = self._write(table, scope, rows, metric_exprs, part)
        slice_entry = replace(entry, column=column, value=str(value))
        self._commit(
            table, slice_entry, lambda existing: existing.value == slice_entry.value
        )
        return metrics

    def compact(self, table: str, fan_in: int) -> None:
        """Run tiered compaction, merging ``fan_in`` or more writes of a level into one of the next.

        The directory count and write amplification then grow only logarithmically with the number
        of writes. Use this only for tables where no slice except the latest is ever rewritten.
        The latest slice is excluded from compaction.
        """
        for level in count():
            candidates = self._manifests.newest(table).writes[:-1]
            level_entries = [entry for entry in candidates if entry.level == level]
            if len(level_entries) < fan_in:
                return
            self._merge(table, level_entries, level + 1)

    def versions(self, table: str = "*") -> list[str]:
        """List all of a table's version directories, including superseded ones."""
        return list(map(self.folder.child, self.folder.names(f"{table}/[0-9]*-*")))

    def superseded(self) -> list[str]:
        """List unreferenced directories left by overwritten data and incomplete writes."""
        unreferenced_paths = []
        for table in sorted(self._manifests.tables()):
            active_paths = {
                self.folder.child(entry.folder)
                for entry in self._manifests.newest(table).writes
            }
            unreferenced_paths += [
                path for path in self.versions(table) if path not in active_paths
            ]
        return unreferenced_paths + self.folder.leftovers()

    def _write(
        self,
        table: str,
        scope: str,
        rows: DataFrame,
        metric_exprs: Sequence[Column] = (),
        part: Column | None = None,
    ) -> tuple[ManifestEntry, dict[str, Any]]:
        version_dir = self._new_folder(table, scope)
        schema = _get_schema_ddl(rows)
        observation = Observation()
        if part is not None:
            rows = rows.withColumn(_PART_COLUMN, part)
            metric_exprs = [
                *metric_exprs,
                F.collect_set(_PART_COLUMN).alias(_PART_COLUMN),
            ]
        observed_df = rows.observe(
            observation, F.count("*").alias("rows"), *metric_exprs
        )
        writer = observed_df.write.option("compression", CODEC)
        writer.parquet(
            self.folder.child(version_dir),
            partitionBy=None if part is None else _PART_COLUMN,
        )
        metrics = dict(observation.get)
        partitions = None if part is None else sorted(metrics.pop(_PART_COLUMN))
        return ManifestEntry(version_dir, schema, parts=partitions), metrics

    def _merge(self, table: str, entries: list[ManifestEntry], level: int) -> None:
        merged_entry, _ = self._write(
            table, "merged", reduce(DataFrame.unionByName, self._scans(entries))
        )

        def replace_compacted_entries(manifest: Manifest) -> Manifest:
            retained_entries = (
                entry for entry in manifest.writes if entry not in entries
            )
            return replace(
                manifest, writes=(replace(merged_entry, level=level), *retained_entries)
            )

        self._manifests.change(table, replace_compacted_entries)

    def _new_folder(self, table: str, scope: str) -> str:
        candidates = (
            f"{table}/{revision:06d}-{scope}"
            for revision in count(self.revision(table) + 1)
        )
        return next(filter(self.folder.claim, candidates))

    def _commit_whole(
        self, table: str, entry: ManifestEntry, facts: Metadata | None
    ) -> None:
        self._manifests.change(
            table, lambda _: Manifest((entry,), True, dict(facts or {}))
        )

    def _commit(
        self,
        table: str,
        entry: ManifestEntry,
        is_replaced: Callable[[ManifestEntry], bool],
    ) -> None:
        def add_entry(manifest: Manifest) -> Manifest:
            retained_entries = (
                existing for existing in manifest.writes if not is_replaced(existing)
            )
            return Manifest((*retained_entries, entry), manifest.hides_adopted)

        self._manifests.change(table, add_entry)

    def _scans(
        self,
        entries: Iterable[ManifestEntry],
        partition_filter: Callable[[int], bool] | None = None,
    ) -> list[DataFrame]:
        """Build one Parquet scan per distinct schema, regardless of the number of directories."""
        paths_by_schema = defaultdict(list)
        for entry in entries:
            path = self.folder.child(entry.folder)
            partition_paths = [
                f"{path}/{_PART_COLUMN}={n}"
                for n in entry.parts or ()
                if not partition_filter or partition_filter(n)
            ]
            paths_by_schema[entry.schema] += (
                [path] if entry.parts is None else partition_paths
            )
        return [
            self.spark.read.schema(schema).parquet(*paths)
            for schema, paths in paths_by_schema.items()
        ]


def _get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
