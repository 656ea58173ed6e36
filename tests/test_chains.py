"""Delay chains shuffle flight legs once, even with a skewed key, and handle edge-case rows."""

import datetime as dt
import re

import pytest

from tallyfold.definitions import load_sql_definitions
from tallyfold.flights.jobs import delay_chains
from tallyfold.operators.partitioning import is_in_skewed_partition
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    query,
    collect_sorted_tuples,
    write_tables,
)


def make_flight_leg(flight_id, tail_num, dep_time, delay=20.0, **overrides):
    defaults = {"year": 2019, "month": 3, "day_of_month": 1, "cancelled": 0.0}
    route = {"origin_airport_id": 1, "dest_airport_id": 1}
    leg = {
        "id": flight_id,
        "tail_num": tail_num,
        "crs_dep_time": dep_time,
        "dep_delay_new": delay,
    }
    return defaults | route | leg | overrides


UNIFORM_LEGS = [
    make_flight_leg(n, f"N{n // 4}", n % 4, 10.0 * (n % 5)) for n in range(2000)
]
SKEWED_LEGS = [
    make_flight_leg(n, "UNKNOWN", n % 7, 10.0 * (n % 5)) for n in range(2000, 3000)
]


def extract_shuffle_keys(plan):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\w+", "", key) for key in keys]


def test_legs_are_shuffled_and_sorted_once(spark, tmp_path):
    plan = get_executed_plan(
        delay_chains(spark, write_tables(tmp_path, flight=UNIFORM_LEGS))
    )
    assert extract_shuffle_keys(plan) == ["tail_num, date"]
    assert plan.count("Sort [") == 1 and "Broadcast" not in plan


def test_skewed_key_is_deduplicated_before_shuffle(spark, tmp_path):
    data_dir = write_tables(tmp_path, flight=UNIFORM_LEGS + SKEWED_LEGS)
    chains_df = delay_chains(spark, data_dir)
    plan = get_executed_plan(chains_df)
    assert extract_shuffle_keys(plan) == [
        "tail_num, date",
        "tail_num, date, crs_dep_time",
    ]
    assert re.search(r"Exchange[^\n]*crs_dep_time.*\n.*WindowGroupLimit.*Partial", plan)
    assert_same_rows(chains_df, query(data_dir, load_sql_definitions()["delay_chains"]))


def test_only_hot_key_partition_is_flagged_as_skewed(spark, as_if_large):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    flagged_df = df.withColumn(
        "crowded", is_in_skewed_partition(df, ["key"])
    ).repartition("key")
    rows = collect_sorted_tuples(
        flagged_df.selectExpr("key", "spark_partition_id()", "crowded")
    )
    hot_partition = rows[0][1]
    assert all(
        is_skewed == (partition == hot_partition) for _, partition, is_skewed in rows
    )


@pytest.mark.parametrize("others", [[], UNIFORM_LEGS])
def test_edge_case_rows_do_not_create_spurious_chains(spark, tmp_path, others):
    edge_case_legs = [
        *[make_flight_leg(-1, "twice", 1), make_flight_leg(-2, "twice", 2)] * 2,
        *(
            make_flight_leg(-3, "reloaded", 1),
            make_flight_leg(None, "reloaded", 1, 0.0),
            make_flight_leg(-4, "reloaded", 2),
        ),
        *(
            make_flight_leg(-5, "revised", 1),
            make_flight_leg(-7, "revised", 2),
            make_flight_leg(-6, "revised", 2, None),
        ),
        *(
            make_flight_leg(-8, "no id", 1),
            make_flight_leg(None, "no id", 2),
            make_flight_leg(-9, "no id", 3),
        ),
        *(
            make_flight_leg(-10, "nan", 1),
            make_flight_leg(-11, "nan", 2, float("nan")),
            make_flight_leg(-12, "nan", None),
        ),
        *(
            make_flight_leg(-13, "lost", 1, dest_airport_id=None),
            make_flight_leg(-14, "lost", 2, origin_airport_id=None),
        ),
        *(
            make_flight_leg(-15, None, 1),
            make_flight_leg(-16, None, 2),
            make_flight_leg(-17, "", 1),
            make_flight_leg(-18, "", 2),
        ),
    ]
    chains_df = delay_chains(
        spark, write_tables(tmp_path, flight=edge_case_legs + others)
    )
    assert collect_sorted_tuples(chains_df.filter("first_id < 0")) == [
        (-3, "reloaded", dt.date(2019, 3, 1), 1, 1, 2, 40),
        (-1, "twice", dt.date(2019, 3, 1), 1, 1, 2, 40),
    ]
