"""Data skew tests: one flight, API response, account or amount makes up a third of its table."""

from decimal import Decimal

import pytest

from tallyfold.cli import get_all_jobs
from tallyfold.definitions import load_sql_definitions
from tallyfold.schemas import FLIGHT_KEY
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    append_table_file,
    query,
    write_tables,
)

HOT_KEY_VALUES = {
    "flight": dict(zip(FLIGHT_KEY, (2019, 2, 1, "NA", 1, 1)), tail_num="N1"),
    "loan": {"account_id": 1},
    "disp": {"account_id": 1},
    "actor_analytics": {"actor_payload": Decimal("700.00")},
}


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    tables = generate_edge_case_tables(seed=2)
    flight_responses = (
        response
        for response in tables["api_replies"]
        if (response["endpoint"], response["status"]) == ("flight", 200)
    )
    longest_response = max(
        flight_responses, key=lambda response: len(response["body"] or "")
    )
    for name, hot_values in {**HOT_KEY_VALUES, "api_replies": longest_response}.items():
        tables[name][::3] = [row | hot_values for row in tables[name][::3]]
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "flight_duplicates",
        "flight_upsert",
        "flights_aircraft_stage",
        "stream_download_health",
        "loans_account_ranking",
        "linked_client_groups",
        "revenue_segments",
    ],
)
def test_hot_key_does_not_drop_or_duplicate_rows(
    spark, as_if_large, configure, hot_dir, name
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        }
    )
    assert_same_rows(
        get_all_jobs()[name](spark, hot_dir),
        query(hot_dir, load_sql_definitions()[name]),
    )


@pytest.mark.parametrize(
    "name", ["flights_airport_weather_stage", "linked_client_groups"]
)
def test_skew_join_splits_hot_key_across_tasks(
    spark, as_if_large, configure, tmp_path, name
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    keys = [(n, n if n % 3 else 0) for n in range(30_000)]
    for file_index in range(3):
        chunk = keys[file_index * 10_000 :][:10_000]
        defaults = {"cancelled": 0.0, "distance": 1.0}
        append_table_file(
            tmp_path,
            "flight",
            [defaults | {"id": n, "origin_airport_id": k} for n, k in chunk],
        )
        append_table_file(
            tmp_path, "disp", [{"client_id": n, "account_id": key} for n, key in chunk]
        )
    other_tables = {
        t: generate_edge_case_tables()[t]
        for t in ("airport_list", "airport_weather", "loan")
    }
    assert "skew=true" in get_executed_plan(
        get_all_jobs()[name](spark, write_tables(tmp_path, **other_tables))
    )
