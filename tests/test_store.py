"""Failure recovery and round-trip tests for stored tables, bundles and CSV files."""

from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from movemerit.sources.bundles import (
    list_complete_bundles,
    publish_bundle,
    read_published,
    list_bundle_tables,
)
from movemerit.sources.csv_files import read_csv, write_csv
from movemerit.sources.folders import Folder
from movemerit.sources.scratch import create_scratch_dir, get_shared_dir
from tests.builders import collect_by_key, collect_sorted


def build_failing_df(spark):
    return spark.range(4).select(
        F.when(F.col("id") > 2, F.raise_error("boom")).otherwise(1)
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_can_be_replaced_by_query_on_itself(spark, new_store):
    store = new_store(numbers=spark.range(3))
    store.append("numbers", spark.range(3, 5))
    filtered_df = store.read("numbers").filter("id > 1")
    assert store.replace("numbers", filtered_df, F.sum("id").alias("total")) == {
        "rows": 3,
        "total": 9,
    }
    assert ids(new_store().read("numbers")) == [2, 3, 4]


def test_failed_write_preserves_previous_table_version(spark, new_store):
    store = new_store()
    store.replace("numbers", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        store.replace("numbers", build_failing_df(spark))
    assert ids(store.read("numbers")) == [0, 1]
    store.replace("numbers", spark.range(1))
    assert ids(store.read("numbers")) == [0]
    assert [Path(path).name for path in store.superseded()] == [
        "000001-whole",
        "000002-whole",
    ]


@pytest.mark.parametrize("run_id", ["007", "a/b=c-d %20*é"])
def test_replace_slice_overwrites_only_target_partition(table, new_store, run_id):
    def build_rewards(reward_run_id, *employee_ids):
        return table(
            "rewards",
            *(
                {"run_id": reward_run_id, "employee_id": employee_id}
                for employee_id in employee_ids
            ),
        )

    store = new_store(
        rewards=build_rewards(run_id, "old").union(build_rewards("7", "other"))
    )
    for _ in range(2):
        store.replace_slice("rewards", "run_id", run_id, build_rewards(run_id, "new"))
        run_by_employee = collect_by_key(store.read("rewards"), "employee_id", "run_id")
        assert run_by_employee == {"new": run_id, "other": "7"}
    assert store.read_slice("rewards", "run_id", "7").count() == 1

    store.replace_slice("rewards", "run_id", run_id, build_rewards(run_id))
    assert collect_by_key(store.read("rewards"), "employee_id", "run_id") == {
        "other": "7"
    }
    assert store.read_slice("rewards", "run_id", run_id).isEmpty()


def test_missing_result_table_is_empty_but_missing_lookup_table_raises(
    table, new_store
):
    log_df = new_store().read("run_log")
    assert log_df.isEmpty() and log_df.dtypes == table("run_log").dtypes
    with pytest.raises(LookupError, match="gazetteer"):
        new_store().read("gazetteer")


def test_failed_publish_rolls_back_and_preserves_previous_bundles(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    valid_tables = {"b": lambda: spark.range(2), "a": lambda: spark.range(0)}
    path = publish_bundle(folder, "first", lambda: valid_tables)
    with pytest.raises(SparkRuntimeException):
        publish_bundle(
            folder,
            "second",
            lambda: {**valid_tables, "c": lambda: build_failing_df(spark)},
        )
    assert (
        [entry.name for entry in tmp_path.iterdir()]
        == list_complete_bundles(folder)
        == ["first"]
    )
    assert list_bundle_tables(Folder(spark, path)) == ["b", "a"]
    assert spark.read.parquet(f"{path}/a").columns == ["id"]


def test_publish_bundle_is_idempotent_after_crash(spark, tmp_path):
    (tmp_path / "report").mkdir()
    folder = Folder(spark, tmp_path)
    prepare = Mock(return_value={"a": lambda: spark.range(1)})
    assert publish_bundle(folder, "report", prepare) == publish_bundle(
        folder, "report", prepare
    )
    assert list_complete_bundles(folder) == ["report"]
    assert len(list(tmp_path.rglob("a/_SUCCESS"))) == 1


@pytest.mark.parametrize("file_format", ["parquet", "csv", "text"])
def test_republishing_with_new_data_replaces_bundle(spark, tmp_path, file_format):
    folder = Folder(spark, tmp_path)
    for text in ("old", "new", "new"):
        tables = {"a": partial(spark.range(1).select, F.lit(text))}
        path = publish_bundle(folder, "report", tables.copy, file_format)
        assert read_published(spark, f"{path}/a").collect() == [(text,)]
    (superseded_dir,) = folder.leftovers()
    assert read_published(spark, f"{superseded_dir}/report/a").collect() == [("old",)]


def test_only_folders_created_by_current_process_can_be_removed(
    spark, new_store, tmp_path
):
    (tmp_path / "store/numbers/000001-whole").mkdir(parents=True)
    store = new_store()
    for _ in range(2):
        store.replace("numbers", spark.range(2))
    assert [Folder(spark, path).remove_if_own() for path in store.superseded()] == [
        False,
        True,
    ]
    assert not store.folder.remove_if_own()
    assert [Path(path).name for path in store.superseded()] == ["000001-whole"]


def test_table_metadata_persists_until_next_write(spark, new_store):
    store = new_store()
    store.replace("numbers", spark.range(2), facts={"sorted": True})
    assert new_store().facts("numbers") == {"sorted": True}
    new_store().append("numbers", spark.range(1))
    assert store.facts("numbers") == {} and ids(store.read("numbers")) == [0, 0, 1]


def test_publish_bundle_fails_fast_on_unwritable_folder(spark, tmp_path):
    (tmp_path / "file").touch()
    prepare = Mock()
    with pytest.raises(OSError, match="cannot write"):
        publish_bundle(Folder(spark, tmp_path / "file"), "report", prepare)
    prepare.assert_not_called()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge cases that CSV readers often corrupt.
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#x",
        "\n",
        "a\r\nb\r",
        "\t",
    ]
    texts.append("é🙂" * 9999)
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 1)
    df = spark.createDataFrame(
        [(t, timestamp, t) for t in texts], "a string, b timestamp_ntz, c string"
    )
    write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted(df)


def test_scratch_dir_is_created_under_shared_dir(spark):
    assert create_scratch_dir(spark).startswith(get_shared_dir(spark))


def test_cluster_requires_configured_shared_dir():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)
