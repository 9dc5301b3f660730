"""Bundles: sets of tables that are published atomically.

A bundle is written to a hidden staging directory, renamed, and then marked complete. The rename is
atomic on HDFS and local disks. On object stores, where a rename is a copy, the completion marker
provides atomicity.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.session import run_concurrently
from movemerit.sources.csv_files import read_csv, write_csv
from movemerit.sources.folders import Folder
from movemerit.sources.tables import CODEC

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "_COMPLETE"

Format = Literal["parquet", "csv", "text"]
Builders = Mapping[str, Callable[[], DataFrame]]


def list_complete_bundles(folder: Folder, pattern: str = "*") -> list[str]:
    """Return the sorted names of the bundles that have a completion marker."""
    return [
        marker.partition("/")[0]
        for marker in folder.names(f"{pattern}/{_COMPLETION_MARKER}")
    ]


def list_bundle_tables(bundle: Folder) -> list[str]:
    """Return the table names of a complete bundle, in their published order."""
    return bundle.read_text(_COMPLETION_MARKER).splitlines()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read one table of a bundle, detecting its file format. CSV columns are read as strings."""
    extensions = {
        name.rpartition(".")[2] for name in Folder(spark, path).names("part-00000*")
    }
    if "csv" in extensions:
        return read_csv(spark, path)
    return spark.read.text(path) if "txt" in extensions else spark.read.parquet(path)


def publish_bundle(
    folder: Folder,
    name: str,
    get_builders: Callable[[], Builders],
    file_format: Format = "parquet",
) -> str:
    """Publish a bundle with one subdirectory per table and return its path.

    ``get_builders`` is called only once the folder is known to be writable. It returns one builder
    per table, and the tables are built and written concurrently. An existing bundle of the same
    name is kept if its rows are identical. It is retired if they differ, or if a crash left it
    without a completion marker.
    """
    with folder.staging() as staging_name:
        writes = {
            table: partial(
                _write, build, folder.child(f"{staging_name}/{table}"), file_format
            )
            for table, build in get_builders().items()
        }
        run_concurrently(folder.spark, writes)
        if folder.holds(f"{name}/{_COMPLETION_MARKER}"):
            if _has_same_rows(folder, name, staging_name, list(writes)):
                log.info("%s is up to date", folder.child(name))
                return folder.child(name)
            folder.rename(f"{name}/{_COMPLETION_MARKER}", f"{name}/_WITHDRAWN")
        folder.swap_in(staging_name, name)
    folder.write_text(f"{name}/{_COMPLETION_MARKER}", "\n".join(writes))
    return folder.child(name)


def _write(build: Callable[[], DataFrame], path: str, file_format: Format) -> None:
    if file_format == "csv":
        write_csv(build(), path)
    elif file_format == "parquet":
        build().write.parquet(path, compression=CODEC)
    else:
        build().write.format(file_format).save(path)


def _has_same_rows(
    folder: Folder, name: str, staging_name: str, tables: list[str]
) -> bool:
    def compute_fingerprint(path: str) -> tuple:
        df = read_published(folder.spark, folder.child(path))
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
        return df.dtypes, df.agg(F.sum(row_hash)).first()

    def is_unchanged(table: str) -> bool:
        return compute_fingerprint(f"{name}/{table}") == compute_fingerprint(
            f"{staging_name}/{table}"
        )

    if list_bundle_tables(Folder(folder.spark, folder.child(name))) != tables:
        return False
    return all(
        run_concurrently(
            folder.spark, {table: partial(is_unchanged, table) for table in tables}
        ).values()
    )
