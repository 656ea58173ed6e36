"""Tests for flight job outputs and for thresholds that small datasets do not reach."""

import csv
import datetime as dt
import json

import pandas as pd
import pytest

from tallyfold.flights import jobs, merge
from tallyfold.flights.download import DownloadPeriod
from tallyfold.flights.selection import AnalysisScope, studied, count_delays, trimmed
from tallyfold.schemas import FLIGHT, FLIGHT_KEY, TABLES, without_id
from tallyfold.sources.catalog import Namespace
from tallyfold.sources.csv import read_csv
from tallyfold.sources.folders import make_unique_name
from tallyfold.sources.tables import read_table, read_tables
from tallyfold.sources.versions import VersionedTables
from tests.support import (
    assert_same_rows,
    make_df,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)


def is_missing(value):
    return value is None or value != value


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write routes from airport 1 with flight counts around each threshold, one aircraft each."""
    routes = {
        2: (10_001, 2500),
        3: (10_000, 5750),
        4: (9_999, 0),
        5: (501, 501),
        6: (500, 0),
        7: (40, 23),
    }
    defaults = {
        "year": 2019,
        "cancelled": 0.0,
        "distance": 100.0,
        "origin_airport_id": 1,
    }
    flights = [
        dict(
            defaults,
            dest_airport_id=dest,
            tail_num=f"N{dest}",
            dep_delay_new=20.0 * (n < num_delayed),
        )
        for dest, (num_flights, num_delayed) in routes.items()
        for n in range(num_flights)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        flight=[flight | {"id": flight_id} for flight_id, flight in enumerate(flights)],
        airport_list=[{"id": n, "origin_airport_id": n} for n in range(8)],
        aircraft=[(n, 2000 + n, f"N{n}", None) for n in routes],
    )


def test_major_routes_are_ranked_separately(spark, busy_dir):
    routes_df = jobs.report_route_reliability(spark, busy_dir)
    assert collect_sorted_tuples(
        routes_df.select("dest_airport_id", "reliability", "major", "nb")
    ) == [
        (2, 25, True, 1),
        (3, 58, True, 2),
        (4, 0, False, 1),
        (5, 100, False, 3),
        (6, 0, False, 1),
        (7, 58, False, 2),
    ]


def test_busy_year_threshold_is_exclusive(spark, busy_dir):
    years_df = jobs.delay_by_manufacture_year(spark, busy_dir)
    assert collect_sorted_tuples(
        years_df.select("manufacture_year", "delays", "busy", "top_position")
    ) == [
        (2002, 0.25, True, 1),
        (2003, 0.57, False, 2),
        (2004, 0, False, 3),
        (2005, 1, False, 4),
        (2006, 0, False, 5),
        (2007, 0.57, False, None),
    ]


def test_delay_extremes_rank_only_routes_above_flight_threshold(spark, busy_dir):
    extremes_df = jobs.route_delay_extremes(spark, busy_dir).select(
        "kind", "position", "dest_airport_id"
    )
    assert [dest for _, _, dest in collect_sorted_tuples(extremes_df)] == [
        4,
        2,
        3,
        5,
        5,
        3,
        2,
        4,
    ]
    stricter_df = jobs.route_delay_extremes(
        spark, busy_dir, count=1, flights_above=9_999
    )
    assert collect_sorted_tuples(stricter_df.select("kind", "dest_airport_id")) == [
        ("least", 2),
        ("most", 3),
    ]


def test_max_distance_falls_back_to_95th_percentile(spark, sample_dir):
    flights_pdf = pd.DataFrame(read_table_rows(sample_dir, "flight")).query(
        "cancelled == 0 and year != 2020"
    )
    expected = flights_pdf.id[
        flights_pdf.distance <= flights_pdf.distance.quantile(0.95)
    ]
    flights_df = trimmed(read_table(spark, sample_dir, "flight"), max_distance=None)
    assert sorted(row.id for row in flights_df.select("id").collect()) == sorted(
        expected
    )


def test_reporting_views_match_reports_after_rebuild(
    spark, awkward_dir, busy_dir, tmp_path
):
    namespace = make_unique_name("reports")
    for data_dir in (awkward_dir, busy_dir):
        jobs.reporting_build(
            spark, data_dir, output_dir=str(tmp_path), namespace=namespace
        )
        views = {
            "year_month": jobs.report_year_month(spark, data_dir),
            "year_weekday": jobs.report_year_weekday(spark, data_dir),
            "daily_reliability": jobs.report_daily_reliability(spark, data_dir),
            "route_reliability": jobs.report_route_reliability(spark, data_dir).where(
                "major"
            ),
        }
        for view, report_df in views.items():
            assert_same_rows(spark.table(f"{namespace}.{view}"), report_df)


def test_ingest_writes_records_rejects_and_counts(spark, awkward_dir, tmp_path):
    records_df = jobs.flight_ingest(spark, awkward_dir, output_dir=str(tmp_path))
    raw_df = read_csv(spark, str(tmp_path / "raw" / "flight"), dict(records_df.dtypes))
    assert_same_rows(raw_df, records_df.replace("", None))

    parsed_ids = {row.reply_id for row in records_df.collect()}
    malformed = {
        (response["reply_id"], response["body"])
        for response in read_table_rows(awkward_dir, "api_replies")
        if (response["endpoint"], response["status"]) == ("flight", 200)
        if response["reply_id"] not in parsed_ids and response["body"] != "[]"
    }
    assert malformed
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "unreadable" / "flight"))
    ) == sorted(malformed)

    metrics = json.loads((tmp_path / "reports" / "flight_ingest.json").read_text())
    assert list(metrics) == ["row_count", *without_id(FLIGHT)]
    assert metrics["row_count"] == records_df.count()
    assert metrics["year"] == records_df.where("year IS NOT NULL").count()


def test_airports_with_error_responses_are_reported(spark, sample_dir, tmp_path):
    airports_df = jobs.airport_list_ingest(spark, sample_dir, output_dir=str(tmp_path))
    assert_same_rows(
        read_csv(
            spark, str(tmp_path / "raw" / "airport_list"), dict(airports_df.dtypes)
        ),
        airports_df,
    )
    errors = collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "airport_errors"), {"airport_id": "bigint"})
    )
    assert errors and not set(errors) & set(
        collect_sorted_tuples(airports_df.select("origin_airport_id"))
    )


def test_resume_list_excludes_skipped_airports(spark, awkward_dir, tmp_path):
    manifest = jobs.download_manifest(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    resume_df = read_csv(
        spark, str(tmp_path / "resume"), {"airport_id": "bigint", "month_start": "date"}
    )
    assert any(row.skipped for row in manifest)
    pending = [
        row[:2]
        for row in manifest
        if row.state in ("failed", "missing") and not row.skipped
    ]
    assert collect_sorted_tuples(resume_df) == sorted(pending)


@pytest.fixture
def airports_csv(tmp_path):
    (tmp_path / "airports.csv").write_text("origin_airport_id\n99\n1000\n")
    return str(tmp_path / "airports.csv")


def test_manifest_for_selected_airports_without_probe(spark, awkward_dir, airports_csv):
    period = DownloadPeriod(probe=None)
    manifest_df = jobs.download_manifest(
        spark, awkward_dir, period=period, airports_csv=airports_csv
    )
    state_counts = collect_sorted_tuples(
        manifest_df.groupBy("airport_id", "state", "skipped").count()
    )
    assert state_counts == [
        (99, "empty", False, 1),
        (99, "missing", False, 14),
        (1000, "missing", False, 15),
    ]


def test_download_plan_lists_due_requests_and_unrequested_airports(
    spark, awkward_dir, airports_csv, tmp_path
):
    period = DownloadPeriod(dt.date(2019, 2, 1), dt.date(2019, 4, 1))
    jobs.download_plan(
        spark,
        awkward_dir,
        period=period,
        airports_csv=airports_csv,
        output_dir=str(tmp_path),
    )
    request_schema = {
        "endpoint": "string",
        "airport_id": "bigint",
        "request_month": "string",
    }
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "due"), request_schema)
    ) == [
        ("airport", 99, None),
        ("airport", 1000, None),
        ("flight", 1000, "2019-02"),
        ("flight", 1000, "2019-03"),
        ("weather", None, "2019-03"),
    ]
    unrequested_df = read_csv(
        spark, str(tmp_path / "never_asked"), {"airport_id": "bigint"}
    )
    assert collect_sorted_tuples(unrequested_df) == [(1000,)]


def test_reads_every_record_type_from_files(spark, tmp_path):
    # Synthetic API responses; the last one is deliberately truncated.
    files = {
        "flight/2019/7.json": '[{"YEAR": 2019.0, "TAIL_NUM": "N1"}, {"YEAR": 2020}]',
        "aircraft/all.json": '[{"TAIL_NUM": "N2", "MANUFACTURE_YEAR": 1998}]',
        "airport_weather/1.json": '[{"STATION": "S", "TMAX": 71.5}]',
        "airport_weather/2.json": '[{"STATION": "S", "TM',
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
    records_df = jobs.record_files_read(spark, str(tmp_path), output_dir=str(tmp_path))
    columns = ("table_name", "position", "year", "tail_num", "manufacture_year", "tmax")
    assert collect_sorted_tuples(records_df.select(*columns)) == [
        ("aircraft", 1, None, "N2", 1998, None),
        ("airport_weather", 1, None, None, None, 71.5),
        ("flight", 1, 2019, "N1", None, None),
        ("flight", 2, 2020, None, None, None),
    ]
    [rejected] = spark.read.parquet(str(tmp_path / "unreadable_files")).collect()
    assert rejected.path.endswith("airport_weather/2.json") and rejected.body == body


@pytest.mark.parametrize("threshold, delayed", [(0, 3), (15, 1)])
def test_delay_threshold_is_exclusive(spark, threshold, delayed):
    rows = [(0, None, delay) for delay in (None, float("nan"), 0, 1, 15, 16)]
    flights_df = make_df(
        spark, rows, cancelled="double", year="bigint", dep_delay_new="double"
    )
    assert collect_sorted_tuples(
        count_delays(studied(flights_df, threshold=threshold))
    ) == [(6, delayed)]


@pytest.mark.parametrize(
    "table, upsert",
    [("flight", merge.upsert_flights), ("airport_weather", merge.upsert_weather)],
)
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, table, upsert):
    target_df, responses_df = read_tables(spark, awkward_dir, table, "api_replies")
    tables = VersionedTables(spark, str(tmp_path))
    merged_df = upsert(target_df, responses_df, tables)
    assert_same_rows(upsert(target_df, responses_df, tables), merged_df)
    assert tables.current_version() == 1
    replayed_df = upsert(
        target_df,
        responses_df.withColumn("reply_id", responses_df.reply_id + 1000),
        tables,
    )
    assert_same_rows(replayed_df.drop("reply_id"), merged_df.drop("reply_id"))
    assert merged_df.select("id").dropna().distinct().count() == merged_df.count()


@pytest.mark.parametrize(
    "table, upsert",
    [("flight", merge.upsert_flights), ("airport_weather", merge.upsert_weather)],
)
def test_out_of_order_upserts_match_single_batch(
    spark, awkward_dir, tmp_path, table, upsert
):
    target_df, responses_df = read_tables(spark, awkward_dir, table, "api_replies")
    single_batch, incremental = (
        VersionedTables(spark, str(tmp_path / name)) for name in "ab"
    )
    for batch_id in (2, 0, 1):
        merged_df = upsert(
            target_df, responses_df.where(f"reply_id % 3 = {batch_id}"), incremental
        )
    assert_same_rows(
        merged_df.drop("id"), upsert(target_df, responses_df, single_batch).drop("id")
    )
    assert merged_df.select("id").dropna().distinct().count() == merged_df.count()
    assert_same_rows(incremental.read("set_aside"), single_batch.read("set_aside"))


def test_interrupted_upsert_touches_only_affected_partition(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    rows_before = collect_sorted_tuples(
        jobs.flight_upsert(spark, awkward_dir, output_dir=output_dir)
    )
    key = (2019, 12, 24, "ZZ", 7, 1)
    body = json.dumps([dict(zip(map(str.upper, FLIGHT_KEY), key))])
    response = {"reply_id": 999, "endpoint": "flight", "status": 200, "body": body}
    landing_dir = write_tables(
        tmp_path, api_replies=[response | {"fetched_at": dt.datetime(2024, 1, 1)}]
    )
    # Zero out the February partition's files so the upsert fails if it reads them.
    february_files = {
        path: path.read_bytes() for path in tmp_path.rglob("part=201902/part-*")
    }
    for path, content in february_files.items():
        path.write_bytes(bytes(len(content)))

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(VersionedTables, "commit", None)
        jobs.flight_upsert(
            spark, awkward_dir, replies_dir=landing_dir, output_dir=output_dir
        )
    after_df = jobs.flight_upsert(
        spark, awkward_dir, replies_dir=landing_dir, output_dir=output_dir
    )
    for path, content in february_files.items():
        path.write_bytes(content)
    assert [path.name for path in tmp_path.rglob("version=2/merged/part=*")] == [
        "part=201912"
    ]
    assert february_files and set(collect_sorted_tuples(after_df)) == {
        *rows_before,
        (*key, None, None, None, None, "inserted"),
    }


def test_load_upsert_and_analysis_end_to_end(spark, tmp_path):
    columns = [*FLIGHT_KEY, "cancelled", "dep_delay_new"]
    rows = [columns, *([2019, 1, day, "ZZ", 7, 1, 0, 0] for day in (1, 2, 3))]
    (tmp_path / "flight").write_text("\n".join(",".join(map(str, row)) for row in rows))
    for table in ("aircraft", "airport_list", "airport_weather"):
        (tmp_path / table).write_text("name\n")
    delayed_flights = [
        dict(zip(map(str.upper, columns), [2019, 1, day, "ZZ", 7, 1, 0, 30]))
        for day in (3, 4)
    ]
    response = {
        "reply_id": 1,
        "endpoint": "flight",
        "status": 200,
        "body": json.dumps(delayed_flights),
    }
    landing_dir = write_tables(
        tmp_path, api_replies=[response | {"fetched_at": dt.datetime(2024, 1, 1)}]
    )

    def get_overall_counts(data_dir, **options):
        rates_df = jobs.delay_by_calendar(spark, data_dir, **options).where(
            "breakdown = 'overall'"
        )
        return collect_sorted_tuples(rates_df.select("flights", "delayed"))

    loaded_dir = str(tmp_path / "loaded")
    merged_dir = str(tmp_path / "merged")
    jobs.warehouse_load(spark, str(tmp_path), output_dir=loaded_dir)
    jobs.flight_upsert(
        spark, loaded_dir, replies_dir=landing_dir, output_dir=merged_dir
    )
    assert (get_overall_counts(loaded_dir), get_overall_counts(merged_dir)) == (
        [(3, 0)],
        [(4, 2)],
    )
    assert get_overall_counts(merged_dir, scope=AnalysisScope(threshold=30)) == [(4, 0)]
    assert get_overall_counts(merged_dir, scope=AnalysisScope(excluded_year=2019)) == []


def test_flights_with_null_keys_are_quarantined(spark, awkward_dir, tmp_path):
    jobs.flight_upsert(spark, awkward_dir, output_dir=str(tmp_path))
    rows = [
        *read_table_rows(awkward_dir, "flight"),
        *jobs.flight_ingest(spark, awkward_dir).collect(),
    ]
    null_key_count = sum(
        any(row[column] is None for column in FLIGHT_KEY) for row in rows
    )
    tables = VersionedTables(spark, str(tmp_path / "flight_versions"))
    assert tables.read("set_aside").count() == null_key_count


def test_route_counts_process_each_response_exactly_once(spark, awkward_dir, tmp_path):
    flights_df, responses_df = read_tables(spark, awkward_dir, "flight", "api_replies")
    tables = VersionedTables(spark, str(tmp_path))
    for batch_filter in ("reply_id > 70", "reply_id > 70", "reply_id < 90"):
        merge.initialize_route_counts(tables, flights_df)
        counts_df = merge.refresh_route_counts(tables, responses_df.where(batch_filter))
    assert_same_rows(counts_df, jobs.route_counts_refresh(spark, awkward_dir))


def test_every_flight_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    invalid_ids = {
        row.id
        for row in jobs.flight_validation(
            spark, awkward_dir, output_dir=str(tmp_path)
        ).collect()
    }
    validated_df = spark.read.parquet(str(tmp_path / "validated")).select(
        "id", "quarantined"
    )
    ids = [row["id"] for row in read_table_rows(awkward_dir, "flight")]
    assert 0 < len(invalid_ids) < len(ids)
    assert collect_sorted_tuples(validated_df) == [(n, n in invalid_ids) for n in ids]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_profile_counts_exclude_null_and_nan(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for table in ("airport_weather", "flight"):
        rows = read_table_rows(data_dir, table)
        for position, (column, data_type) in enumerate(TABLES[table].items(), 1):
            non_missing_count = sum(not is_missing(row[column]) for row in rows)
            expected.append(
                (table, column, position, data_type, len(rows), non_missing_count)
            )
    assert collect_sorted_tuples(jobs.profile_columns(spark, data_dir)) == sorted(
        expected
    )
