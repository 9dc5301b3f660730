"""Test that streams match batch results regardless of arrival order, micro-batching or crashes."""

import random
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from movemerit.queries import live
from movemerit.queries.sql import render_sql
from movemerit.sources.folders import Folder
from movemerit.sources.store import Store
from movemerit.sources.tables import Tables
from movemerit.streaming.employees import SESSIONS, group_sessions, track_progress
from movemerit.streaming.loading import HR_QUARANTINE, quarantine_hr_rows
from movemerit.streaming.sinks import LiveTable
from tests.builders import NOW, build_arrow_table, collect_by_key
from tests.comparison import assert_matches_sql

STATIC_TABLES = ("employees", "employee_sports", "sport_catalog")


class CrashingStore(Store):
    """Store that fails once, after batch 1 is written but before the stream commits it."""

    crashed = False

    def replace_slice(self, table, column, value, rows, *metrics, **options):
        write_result = super().replace_slice(
            table, column, value, rows, *metrics, **options
        )
        if value == 1 and not self.crashed:
            self.crashed = True
            raise InterruptedError
        return write_result


@pytest.mark.parametrize(
    "name", [name for name in vars(live) if name.startswith("stream_")]
)
def test_stream_matches_batch_after_out_of_order_data_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source = "hr_rows" if name == "stream_hr_upsert" else "activities"
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    arrival_order = random.Random(1).sample(range(len(rows)), len(rows))
    input_dir = tmp_path / f"{source}.parquet"
    input_dir.mkdir()
    store = CrashingStore(
        spark, f"{tmp_path}/store", Tables(spark, awkward_dir).pick(*STATIC_TABLES)
    )
    monkeypatch.setattr(live, "scratch_store", lambda *_: store)

    def run_stream():
        try:
            return getattr(live, name)(spark, str(tmp_path))
        finally:
            for stream in spark.streams.active:
                stream.stop()

    pq.write_table(rows.take(arrival_order[::2]), input_dir / "first.parquet")
    run_stream()
    pq.write_table(rows.take(arrival_order[1::2]), input_dir / "second.parquet")
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert_matches_sql(run_stream(), render_sql(name), awkward_dir)


def test_late_activity_merges_two_sessions(spark, new_store, tmp_path):
    (tmp_path / "activities.parquet").mkdir()
    store = new_store()
    stream_df = Tables(spark, str(tmp_path)).stream("activities")

    def ingest_batch(*hours):
        starts = (NOW.replace(hour=hour) for hour in hours)
        rows = [
            {
                "activity_id": start.hour,
                "start_date": start,
                "end_date": start.replace(minute=30),
            }
            for start in starts
        ]
        path = tmp_path / f"activities.parquet/{hours[0]}.parquet"
        pq.write_table(build_arrow_table("activities", rows), path)
        group_sessions(stream_df, store).awaitTermination()
        return collect_by_key(SESSIONS.read(store), F.hour("start"), "n_activities")

    assert ingest_batch(8, 10, 20) == {8: 1, 10: 1, 20: 1}
    assert ingest_batch(9) == {8: 3, 20: 1}
    assert SESSIONS.changes(store).filter("batch_id = 1 AND hour(start) = 20").isEmpty()


def test_hr_rows_without_an_id_are_quarantined(spark, new_store, awkward_dir):
    tables = Tables(spark, awkward_dir)
    store = new_store()
    original_conf = spark.conf.getAll
    quarantine_hr_rows(tables.stream("hr_rows"), store).awaitTermination()
    assert spark.conf.getAll == original_conf
    null_id_df = tables["hr_rows"].filter("id_salarie IS NULL")
    assert HR_QUARANTINE.read(store).collect() == null_id_df.collect() != []


def test_compaction_preserves_rows_on_batch_replay(spark, new_store):
    uncompacted = LiveTable("plain", "id bigint, value int", key=["id"])
    compacted = replace(uncompacted, name="compacted", compact_every=2)
    store = new_store()
    for batch_id in (0, 1, 2, 2):
        is_removed = (F.col("id") == 1) & F.lit(batch_id == 1)
        batch_df = spark.range(batch_id, 4).withColumns(
            {"value": F.lit(batch_id), "removed": is_removed}
        )
        for sink in (uncompacted, compacted):
            sink.write(store, batch_df, batch_id)
    for sink in (uncompacted, compacted):
        assert collect_by_key(sink.read(store), "id", "value") == {0: 0, 2: 2, 3: 2}
    assert compacted.changes(store).count() == 5 < uncompacted.changes(store).count()


def test_small_batches_are_compacted_without_directory_listing(
    spark, new_store, monkeypatch
):
    sink = LiveTable("feed", "id bigint", compact_every=3)
    store = new_store()
    monkeypatch.setattr(Folder, "names", lambda *_: pytest.fail("a folder was listed"))
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 9, 10):
        sink.write(
            store, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    result_df = sink.read(new_store())
    assert sorted(row.id for row in result_df.collect()) == list(range(11))
    assert len({path.rpartition("/")[0] for path in result_df.inputFiles()}) == 3


@pytest.mark.parametrize("job", [track_progress, group_sessions])
def test_micro_batch_reads_only_affected_partitions(
    spark, stocked_store, table, tmp_path, job
):
    (tmp_path / "activities.parquet").mkdir()
    store = stocked_store(
        **{name: table(name, {}) for name in ("employees", "employee_sports")}
    )

    def ingest_batch(first_id, *years):
        starts = (NOW.replace(year=year) for year in years)
        rows = [
            {"activity_id": activity_id, "start_date": start, "end_date": start}
            for activity_id, start in enumerate(starts, first_id)
        ]
        pq.write_table(
            build_arrow_table("activities", rows),
            tmp_path / f"activities.parquet/{first_id}.parquet",
        )
        job(Tables(spark, str(tmp_path)).stream("activities"), store).awaitTermination()

    ingest_batch(1, 2024, 2025, 2026)
    _, unaffected_partition, _ = sorted(tmp_path.glob("store/*/*/stored_part=*"))
    for path in unaffected_partition.glob("*.parquet"):
        path.write_text("deliberately damaged, so that reading it would fail")
    ingest_batch(10, 2024, 2026)


def test_multi_month_session_merges_activities_from_any_month(
    spark, new_store, tmp_path
):
    (tmp_path / "activities.parquet").mkdir()
    store = new_store()
    stream_df = Tables(spark, str(tmp_path)).stream("activities")
    for activity_id, (start_days_ago, end_days_ago) in enumerate(
        [(300, 300), (300, 0), (100, 100)]
    ):
        interval = {
            "start_date": NOW - timedelta(start_days_ago),
            "end_date": NOW - timedelta(end_days_ago),
        }
        rows = build_arrow_table(
            "activities", [{"activity_id": activity_id, **interval}]
        )
        pq.write_table(rows, tmp_path / f"activities.parquet/{activity_id}.parquet")
        group_sessions(stream_df, store).awaitTermination()
    assert [row.n_activities for row in SESSIONS.read(store).collect()] == [3]
