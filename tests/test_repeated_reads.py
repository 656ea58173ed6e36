"""Test that jobs share scans of large tables without changing the results for edge-case rows."""

import datetime as dt
import json

import pytest

from tallyfold.concurrency import run_concurrently
from tallyfold.definitions import load_sql_definitions
from tallyfold.flights import jobs, merge
from tallyfold.operators.shared_counts import build_shared_counts
from tallyfold.plans import refresh
from tallyfold.plans.jobs import flights_refresh_run
from tallyfold.schemas import FLIGHT_KEY
from tallyfold.sources.catalog import Namespace
from tallyfold.sources.tables import get_merged_versions, read_table
from tests.support import (
    assert_same_rows,
    make_df,
    query,
    recorded_scans,
    collect_sorted_tuples,
    write_tables,
)


def count_scans(path_fragment, scans):
    return sum(path_fragment in path for path in scans)


def test_refresh_shares_staging_table_scans(spark, awkward_dir, tmp_path):
    with recorded_scans(spark) as scans:
        monthly_df = flights_refresh_run(spark, awkward_dir, output_dir=str(tmp_path))
        assert_same_rows(
            monthly_df,
            query(awkward_dir, load_sql_definitions()["flights_refresh_run"]),
        )
    assert count_scans("flights_clean_stage", scans) == 2
    assert count_scans("flights_aircraft_stage", scans) == 2
    assert count_scans("flights_airport_weather_stage", scans) == 1
    assert count_scans("/delay_study/", scans) == 5
    assert len(list((tmp_path / "delay_study").iterdir())) == 17


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (1, "a"), (1, None), (None, "a"), (None, ""), (None, None)]]
)
def test_shared_counts_distinguish_null_keys_from_other_grouping_sets(spark, rows):
    df = make_df(spark, rows, id="bigint", name="string")
    groupings = {"ids": ["id"], "names": ["name"], "both": ["name", "id"]}
    counts = build_shared_counts(lambda: df, **groupings)
    for name, group_columns in groupings.items():
        assert collect_sorted_tuples(counts[name]()) == collect_sorted_tuples(
            df.groupBy(group_columns).count()
        )


@pytest.mark.parametrize("asked, expected", [([], 0), (["years", "tails"] * 3, 1)])
def test_shared_counts_scan_lazily_and_at_most_once(
    spark, awkward_dir, asked, expected
):
    flights_df = read_table(spark, awkward_dir, "flight")
    with recorded_scans(spark) as scans:
        counts = build_shared_counts(
            lambda: flights_df, years=["year"], tails=["tail_num"]
        )
        run_concurrently(spark, *(counts[name] for name in asked))
    assert len(scans) == expected


def test_merges_do_not_rescan_for_existing_ids_and_keys(spark, tmp_path, monkeypatch):
    def make_flight(flight_number, columns=FLIGHT_KEY):
        return dict(zip(columns, (2019, 3, 1, "ZZ", flight_number, 1)))

    def make_response(year, *flight_numbers):
        # Build a synthetic API response.
        body = json.dumps(
            [
                make_flight(number, map(str.upper, FLIGHT_KEY))
                for number in flight_numbers
            ]
        )
        response = {"endpoint": "flight", "status": 200, "body": body}
        return response | {"reply_id": year, "fetched_at": dt.datetime(year, 1, 1)}

    data_dir = write_tables(
        tmp_path / "in",
        flight=[
            make_flight(1) | {"id": 1},
            make_flight(1) | {"id": 2},
            make_flight(None) | {"id": 2**50},
        ],
        api_replies=[make_response(2020, 2, None), make_response(2030, 1, 3, None)],
        **dict.fromkeys(["aircraft", "airport_list", "airport_weather"], []),
    )
    # Mimic large tables, which are not repartitioned and so have no shuffle to reuse across scans.
    monkeypatch.setattr(merge, "spread", lambda df, _key: df)
    # Make the run fail after the merges so that only their scans are counted.
    monkeypatch.setattr(refresh, "read_tables", None)
    with recorded_scans(spark) as scans, pytest.raises(TypeError, match="not callable"):
        flights_refresh_run(spark, data_dir, output_dir=str(tmp_path))
    assert count_scans("warehouse/flight", scans) == 4
    assert count_scans("flight_versions/version=1/merged/", scans) == 3

    versions = get_merged_versions(spark, str(tmp_path), "flight")
    ids = dict(versions.read("merged").select("op_carrier_fl_num", "id").collect())
    assert ids[1] == 2 and 2**50 < ids[2] < ids[3]
    quarantined_df = versions.read("set_aside").select("id", "reply_id")
    assert collect_sorted_tuples(quarantined_df) == [
        (None, 2020),
        (None, 2030),
        (2**50, None),
    ]


@pytest.fixture
def raw_dir(tmp_path):
    (tmp_path / "flight").write_text("YEAR,TAIL_NUM\n2019,N1\n2019,N1\n,\n")
    for table in ("aircraft", "airport_list", "airport_weather"):
        (tmp_path / table).write_text("NAME\n")
    return str(tmp_path)


def test_warehouse_load_validates_and_profiles_in_two_scans(spark, raw_dir):
    with recorded_scans(spark) as scans:
        column_profiles = collect_sorted_tuples(
            jobs.warehouse_load(spark, raw_dir, output_dir=raw_dir)
        )
    assert ("flight", "tail_num", "string", 3, 2, 1, 4) in column_profiles
    assert ("aircraft", "tail_num", "string", 0, 0, 0, None) in column_profiles
    assert count_scans("warehouse/flight", scans) == 2
