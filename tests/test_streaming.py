"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import datetime as dt
import json
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfold.definitions import load_sql_definitions
from tallyfold.streaming import change_log, flights, jobs
from tallyfold.streaming.change_log import ChangeLog
from tallyfold.streaming.runner import StreamRunner, read_stream
from tests.support import (
    assert_same_rows,
    append_table_file,
    query,
    read_table_rows,
    collect_sorted_tuples,
)

STREAMS = {
    "stream_daily_reliability": "flight",
    "stream_aircraft_status": "flight",
    "stream_delay_alerts": "flight",
    "stream_flight_ingest": "api_replies",
    "stream_download_health": "api_replies",
}


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    [commits_dir] = output_dir.glob("*/progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_late_data_restarts_and_batch_replay(
    spark, awkward_dir, tmp_path, name
):
    job, table = getattr(jobs, name), STREAMS[name]
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    for lookup_table in ("airport_list", "airport_weather"):
        shutil.copy(Path(awkward_dir) / f"{lookup_table}.parquet", landing_dir)
    rows = read_table_rows(awkward_dir, table)
    random.Random(2).shuffle(rows)

    for batch_index in range(3):
        append_table_file(landing_dir, table, rows[batch_index::3])
        job(spark, str(landing_dir), output_dir=str(output_dir))
        if batch_index == 1:
            delete_last_commit(output_dir)
    result_df = job(spark, str(landing_dir), output_dir=str(output_dir))
    assert_same_rows(result_df, query(awkward_dir, load_sql_definitions()[name]))


def test_single_run_processes_multiple_micro_batches(spark, awkward_dir, tmp_path):
    rows = read_table_rows(awkward_dir, "flight")
    for batch_index in range(3):
        append_table_file(tmp_path, "flight", rows[batch_index::3])
    daily_df = flights.daily_reliability(
        read_stream(spark, str(tmp_path), "flight", files_per_batch=1)
    )
    result_df = StreamRunner(str(tmp_path / "out")).keep_current(
        daily_df, "days", ["date"]
    )
    assert len(list((tmp_path / "out" / "days").iterdir())) == 3
    assert_same_rows(
        result_df,
        query(awkward_dir, load_sql_definitions()["stream_daily_reliability"]),
    )


def test_malformed_responses_are_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        append_table_file(
            tmp_path, "api_replies", read_table_rows(awkward_dir, "api_replies")
        )
        jobs.stream_flight_ingest(
            spark, str(tmp_path), output_dir=str(tmp_path / "out")
        )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "flight_ingest" / "unreadable")
    )
    assert (
        0
        < quarantined_df.count()
        == quarantined_df.select("reply_id").distinct().count()
    )


def test_micro_batch_reads_only_affected_partitions(spark, tmp_path):
    def ingest_response(reply_id, month_airport_pairs):
        records = [
            {"YEAR": 2019, "MONTH": month, "ORIGIN_AIRPORT_ID": airport_id}
            for month, airport_id in month_airport_pairs
        ]
        response = {"reply_id": reply_id, "endpoint": "flight", "status": 200}
        payload = {"fetched_at": dt.datetime(2023, 6, 1), "body": json.dumps(records)}
        append_table_file(tmp_path, "api_replies", [response | payload])
        return jobs.stream_flight_ingest(
            spark, str(tmp_path), output_dir=str(tmp_path / "out")
        )

    ingest_response(
        1, [(month, airport_id) for month in (1, 2, 3) for airport_id in range(20)]
    )
    updated_keys = {(1, 0), (3, 19)}
    # Zero out the unaffected files so that any attempt to read them fails the batch.
    unaffected_files = {
        path: path.read_bytes()
        for path in (tmp_path / "out").rglob("records/*/part-*")
        for table in [pq.ParquetFile(path).read().to_pydict()]
        if updated_keys.isdisjoint(zip(table["month"], table["origin_airport_id"]))
    }
    for path, content in unaffected_files.items():
        path.write_bytes(bytes(len(content)))
    result_df = ingest_response(2, [*updated_keys, (4, 7)])
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert (
        len(unaffected_files) > 15
        and [row.records for row in result_df.collect()] == [1] * 61
    )


def test_change_log_reads_from_latest_snapshot_and_recovers_from_crashes(
    spark, tmp_path, monkeypatch
):
    log = ChangeLog(str(tmp_path), "key int, value int", ["key"], snapshot_every=8)
    expected = {}
    for batch_id in range(50):
        changes_df = spark.sql(f"SELECT {batch_id % 19} AS key, {batch_id} AS value")
        expected[batch_id % 19] = batch_id
        if batch_id == 15:
            with monkeypatch.context() as patch, pytest.raises(TypeError):
                patch.setattr(change_log, "mark_complete", None)
                log.write(changes_df, batch_id)
            assert collect_sorted_tuples(log.read(spark)) == sorted(expected.items())
        for _ in range(2 if batch_id == 23 else 1):
            log.write(changes_df, batch_id)
    assert collect_sorted_tuples(log.read(spark)) == sorted(expected.items())
    scanned_dirs = {path.split("/")[-2] for path in log.read(spark).inputFiles()}
    assert scanned_dirs == {"snapshot=47", "batch=48", "batch=49"}
