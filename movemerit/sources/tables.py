"""Read Parquet tables stored at ``<folder>/<name>.parquet`` as either a file or a directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from movemerit.sources.folders import Folder
from movemerit.sources.schemas import SCHEMAS

# Parquet compression codec. Unlike Spark's default, it also compresses IDs and hex digests well.
CODEC = "zstd"

_BYTES_PER_CORE = 128 << 20


@dataclass(frozen=True)
class Tables:
    """Read-only access to the Parquet tables in a directory."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def holds(self, name: str) -> bool:
        """Return whether the table exists."""
        return Folder(self.spark, self.folder).holds(f"{name}.parquet")

    def pick(self, *names: str) -> dict[str, DataFrame]:
        """Read multiple tables by name. Only the geocode cache is optional and skipped if missing."""
        return {
            name: self[name]
            for name in names
            if name != "geocode_cache" or self.holds(name)
        }

    def as_delivered(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for schema validation."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream with its declared schema.

        Micro-batches are limited to ``files_per_batch`` files if given, and otherwise to a byte
        size proportional to the cluster's core count.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_CORE * num_cores)
        # The streaming file source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
