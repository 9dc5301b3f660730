"""Read HR and sport data from multiple .xlsx files.

Executors unzip and parse the files in parallel. Header validation, column mapping and date
conversion then run as DataFrame operations. An invalid file is reported without failing the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from movemerit.functions.dates import serial_date
from movemerit.sources import xlsx
from movemerit.sources.schemas import (
    HR_COLUMNS,
    HR_HEADERS,
    POSITION,
    SPORT_COLUMNS,
    SPORT_HEADERS,
)

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Message for each header validation status other than "ok".
HEADER_STATUS_MESSAGES = {
    "unreadable": "cannot be read",
    "rejected": "lack a required header",
    "warning": "have extra columns",
}

_DATE_COLUMNS = ("birth_date", "hire_date")


def read_workbook_files(
    spark: SparkSession, input_dir: str, sport_pattern: str = "(?i)sport"
) -> DataFrame:
    """Load .xlsx files recursively, tagging names matching ``sport_pattern`` as sport, others as HR."""
    files_df = spark.read.load(
        input_dir,
        format="binaryFile",
        pathGlobFilter="*.xlsx",
        recursiveFileLookup=True,
    )
    is_sport = F.substring_index("path", "/", -1).rlike(sport_pattern)
    return files_df.select(
        F.col("path").alias("source_file"),
        F.when(is_sport, "sport").otherwise("hr").alias("sheet_kind"),
        F.col("content").alias("file_bytes"),
    )


def read_sheets(files_df: DataFrame, headers_only: bool = False) -> DataFrame:
    """Parse the first sheet of each file into rows.

    Every file yields a header row. Unless ``headers_only`` is set, files with all required headers
    also yield their data rows.
    """
    hr_headers, sport_headers = (
        [] if headers_only else list(headers) for headers in (HR_HEADERS, SPORT_HEADERS)
    )
    parse_batches = partial(
        xlsx.sheet_rows, lambda kind: sport_headers if kind == "sport" else hr_headers
    )
    contents_df = files_df.select("source_file", "sheet_kind", "file_bytes")
    # Parsing costs far more than reading, so repartition inputs with few splits to use all cores.
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if contents_df.rdd.getNumPartitions() < num_cores:
        contents_df = contents_df.repartition(num_cores, "source_file")
    return contents_df.mapInArrow(
        parse_batches, from_arrow_schema(xlsx.SHEET_ROW_SCHEMA)
    )


def check_headers(sheets_df: DataFrame) -> DataFrame:
    """Return each file's status: unreadable, rejected (missing header), warning (extra) or ok."""
    extra_headers = F.array_except("headers", _required_headers())
    status = (
        F.when(F.col("headers").isNull(), "unreadable")
        .when(F.size(_missing_headers()) > 0, "rejected")
        .when(F.size(extra_headers) > 0, "warning")
        .otherwise("ok")
    )
    return sheets_df.where(F.col("source_row") == 1).select(
        "source_file",
        status.alias("status"),
        F.array_join(F.sort_array(_missing_headers()), "|").alias("missing_headers"),
        F.array_join(F.sort_array(extra_headers), "|").alias("extra_headers"),
    )


def extract_data_rows(sheets_df: DataFrame) -> DataFrame:
    """Extract the non-blank data rows of files that have all required headers.

    Values are returned as strings under the stored column names.
    """
    hr_columns = _map_cells_to_columns(HR_HEADERS)
    sport_columns = _map_cells_to_columns(SPORT_HEADERS)
    columns = {
        name: F.when(_is_sport(), sport_columns.get(name)).otherwise(
            hr_columns.get(name)
        )
        for name in hr_columns | sport_columns
    }
    return (
        sheets_df.where(F.col("source_row") > 1)
        .select(
            *POSITION,
            "sheet_kind",
            *(expr.alias(name) for name, expr in columns.items()),
        )
        .dropna(how="all", subset=list(columns))
    )


def split_deliveries(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``extract_data_rows`` into HR and sport inputs for the loading stage."""

    def select_delivery(
        condition: Column, column_mapping: Mapping[str, str]
    ) -> DataFrame:
        columns = (
            F.col(stored_name).alias(source_name)
            for source_name, stored_name in column_mapping.items()
        )
        return df.where(condition).select(*POSITION, *columns)

    return select_delivery(~_is_sport(), HR_COLUMNS), select_delivery(
        _is_sport(), SPORT_COLUMNS
    )


def _is_sport() -> Column:
    return F.col("sheet_kind").eqNullSafe("sport")


def _required_headers() -> Column:
    return F.when(_is_sport(), F.lit(list(SPORT_HEADERS))).otherwise(
        F.lit(list(HR_HEADERS))
    )


def _missing_headers() -> Column:
    return F.array_except(_required_headers(), "headers")


def _map_cells_to_columns(header_mapping: Mapping[str, str]) -> dict[str, Column]:
    columns = {}
    for index, name in enumerate(header_mapping.values()):
        text = F.get("cells", index)
        if name in _DATE_COLUMNS:
            parsed_date = F.when(F.get("numbers", index), serial_date(text))
            text = F.coalesce(parsed_date.cast("string"), text)
        columns[name] = text
    return columns
