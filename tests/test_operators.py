"""Test the generic operators on skewed, multi-partition data (one key has a third of the rows)."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.functions.bins import Bins
from tallyfold.operators import (
    aggregates,
    columns,
    dedup,
    distribution,
    joins,
    ordering,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(7)
GROUPS = ["hot"] * 5 + [None, *"abcdefghi"]
ROWS = [
    (n, _rng.choice(GROUPS), _rng.choice([None, *range(-5, 60)])) for n in range(3000)
]


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, id="bigint", group="string", x="bigint").repartition(5)


def sort_descending(records):
    return sorted(records, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))


def groups():
    return {group: [row for row in ROWS if row[1] == group] for group in GROUPS}


def get_non_null_values(records):
    return [x for _, _, x in records if x is not None]


def test_global_row_number(rows):
    numbered_df = ordering.with_row_number(rows, [F.desc("x"), "id"], "n")
    assert collect_sorted_tuples(numbered_df.select("n", "id")) == [
        (n, row[0]) for n, row in enumerate(sort_descending(ROWS), 1)
    ]


def test_row_number_within_groups(rows):
    numbered_df = ordering.with_row_number(rows, [F.desc("x"), "id"], "n", by=["group"])
    expected = {
        row[0]: n
        for records in groups().values()
        for n, row in enumerate(sort_descending(records), 1)
    }
    assert dict(collect_sorted_tuples(numbered_df.select("id", "n"))) == expected


def test_running_totals_accumulate_across_partitions(rows):
    totals_df = ordering.with_running_totals(
        rows.fillna(0), ["id"], ["x"], by=["group"]
    )
    expected = []
    for records in groups().values():
        running_totals = list(itertools.accumulate(x or 0 for _, _, x in records))
        expected += [
            (row[0], total, running_totals[-1])
            for row, total in zip(records, running_totals)
        ]
    assert collect_sorted_tuples(
        totals_df.select("id", "x_so_far", "x_total")
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group_below_and_above_window_group_limit(rows, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    top_df = ordering.top_n_per_group(rows, ["group"], [F.desc("x"), "id"], 3)
    expected = [
        (row[0], n)
        for records in groups().values()
        for n, row in enumerate(sort_descending(records)[:3], 1)
    ]
    assert collect_sorted_tuples(top_df.select("id", "position")) == sorted(expected)


def test_dense_rank_and_top_k(spark):
    df = make_df(spark, [(20,), (10,), (30,), (20,), (None,)], x="int")
    expected_ranks = [(None, None), (10, 1), (20, 2), (20, 2), (30, 3)]
    assert (
        collect_sorted_tuples(ordering.with_dense_rank(df, "x", "rank"))
        == expected_ranks
    )
    assert collect_sorted_tuples(ordering.top_k(df, [F.desc("x")], 2)) == [
        (20, 2),
        (30, 1),
    ]


@pytest.mark.parametrize("weighted", [False, True])
def test_summary_matches_numpy(rows, weighted):
    percentiles = [0, 1, 50, 95, 100]
    source_df, weight_column = (
        (rows.groupBy("group", "x").count(), "count") if weighted else (rows, None)
    )
    expected = []
    for group, records in groups().items():
        values = np.array(get_non_null_values(records), float)
        expected.append(
            {
                "group": group,
                "n": len(values),
                "total": values.sum(),
                "mean": values.mean(),
                "std": values.std(ddof=1),
                "min": values.min(),
                "max": values.max(),
                **{
                    f"p{percentile}": np.percentile(values, percentile)
                    for percentile in percentiles
                },
            }
        )
    assert_same_rows(
        distribution.summarize(source_df, "x", percentiles, ["group"], weight_column),
        expected,
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 3, 4, None], (4, 1.29, 1.3, 2.5, 3.85)),
        ([7], (1, None, 7, 7, 7)),
        ([None], (0, None, None, None, None)),
    ],
)
def test_describe_small_inputs(spark, values, expected):
    summary_df = distribution.describe(
        make_df(spark, [(value,) for value in values], x="int"), "x"
    )
    assert collect_sorted_tuples(
        summary_df.select("n", "std", "p10", "p50", "p95")
    ) == [expected]


def test_trim_at_percentile_keeps_ties(rows):
    values = get_non_null_values(ROWS)
    expected_count = sum(value <= np.percentile(values, 95) for value in values)
    assert distribution.trim_at_percentile(rows, "x", 95).count() == expected_count


def test_histogram_matches_numpy(rows):
    counts_df = distribution.histogram(
        rows, F.col("x"), Bins(0, 50, 2), "n", by=["group"]
    )
    expected = [
        {"group": group, "bin_lo": 2 * index, "bin_hi": 2 * index + 2, "n": n}
        for group, records in groups().items()
        for index, n in enumerate(
            np.histogram(get_non_null_values(records), range(0, 51, 2))[0]
        )
    ]
    assert_same_rows(counts_df, expected)


@pytest.mark.parametrize("n", [0, 1, 700, 5000])
def test_sample_has_exact_size_and_is_independent_of_partitioning(rows, n):
    sample = collect_sorted_tuples(distribution.sample_n(rows, "id", n, seed=3))
    assert len(set(sample)) == min(n, len(ROWS)) and set(sample) <= set(ROWS)
    assert sample == collect_sorted_tuples(
        distribution.sample_n(rows.orderBy(F.desc("id")), "id", n, seed=3)
    )


def test_sample_depends_on_seed(rows):
    first, second = (
        collect_sorted_tuples(distribution.sample_n(rows, "id", 50, seed))
        for seed in (1, 2)
    )
    assert first != second


def test_keep_latest_returns_one_intact_row_per_key(spark):
    records = [
        ("a", 1998, 1, 5),
        ("a", 2001, 2, None),
        ("a", None, 3, 7),
        (None, None, 4, 8),
    ]
    aircraft_df = make_df(
        spark, records, tail="string", year="int", id="int", seats="int"
    )
    latest_df = dedup.keep_latest(aircraft_df, ["tail"], ["year", "id"])
    assert collect_sorted_tuples(latest_df) == [
        (None, None, 4, 8),
        ("a", 2001, 2, None),
    ]


def test_lookup_is_null_safe_only_when_enabled(spark):
    facts_df = make_df(spark, [(1,), (None,)], key="int")
    lookup_df = make_df(spark, [(1, "one"), (None, "none")], key="int", name="string")
    assert collect_sorted_tuples(joins.lookup(facts_df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
    ]
    joined_df = joins.lookup(facts_df, lookup_df, ["key"], nulls_match=True)
    assert collect_sorted_tuples(joined_df) == [(None, "none"), (1, "one")]


def test_lookup_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) AS key"
    )
    key_counts_df = facts_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        facts_df.join(key_counts_df, "key", "left")
    )
    assert "skew=true" in get_executed_plan(
        joins.lookup(facts_df, key_counts_df, ["key"])
    )


def test_parent_mean_is_weighted_by_count(spark):
    salaries_df = make_df(
        spark,
        [("d", "F", 100, 1), ("d", "M", 500, 2)],
        d="string",
        g="string",
        s="int",
        n="int",
    )
    result_df = salaries_df.select("g", aggregates.pct_of_parent_mean("s", "n", ["d"]))
    assert collect_sorted_tuples(result_df) == [("F", 50), ("M", 125)]


def test_only_complete_bundles_are_priced(spark):
    offers = [
        ("A", "x", 8),
        ("A", "x", 9),
        ("A", "y", 12),
        ("A", "z", 1),
        ("B", "x", 1),
        ("B", "x", 2),
    ]
    prices_df = make_df(spark, offers, city="string", role="string", pay="int")
    bundles_df = aggregates.compute_min_bundle_price(
        prices_df, ["city"], "role", "pay", {"x": "x", "y": "y"}, "cost"
    )
    assert collect_sorted_tuples(bundles_df) == [("A", 8, 12, 20)]
    assert collect_sorted_tuples(
        aggregates.find_groups_with_all_items(prices_df, ["city"], "role", ["x", "y"])
    ) == [("A", 3)]


def test_flatten_and_union(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, struct(2 AS low, struct(3 AS `a.b`) AS more) AS salary"
    )
    flat_df = columns.flatten_structs(nested_df, sep=";")
    assert flat_df.first().asDict() == {"id": 1, "salary;low": 2, "salary;more;a.b": 3}
    batches = [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS c, 4 AS a")]
    assert collect_sorted_tuples(columns.union_batches(batches)) == [
        (1, 2, None),
        (4, None, 3),
    ]
