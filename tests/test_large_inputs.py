"""Tests that shuffles, sorts and per-task memory usage stay small as tables grow."""

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tallyfold.cli import get_all_jobs
from tallyfold.offers.extract import LISTING_LAYOUT
from tallyfold.operators import dedup
from tallyfold.operators.html_records import extract_html_records
from tallyfold.operators.partitioning import spread
from tallyfold.sources.csv import read_csv, write_csv
from tallyfold.sources.folders import make_unique_name
from tests.support import get_executed_plan, collect_sorted_tuples, write_tables

MB = 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default Arrow batch size and concurrent writer limits."""
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    return session


def upsert_overlapping_keys(spark):
    target_df = spark.range(1000).selectExpr("id", "id AS key", "'old' AS value")
    updates_df = spark.range(900, 1100).selectExpr(
        "id AS key", "'new' AS value", "id AS fetched"
    )
    return dedup.upsert(target_df, updates_df, ["key"], ["fetched"], F.lit(999))[0]


def test_upsert_does_not_shuffle_or_sort_unmatched_rows(spark, as_if_large):
    plan = get_executed_plan(upsert_overlapping_keys(spark))
    assert "SortMergeJoin" not in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["key"]


@pytest.mark.parametrize("words", [1, 4, 2**20])
def test_upsert_is_correct_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(dedup, "FILTER_WORDS", words)
    merged_df = upsert_overlapping_keys(spark)
    assert collect_sorted_tuples(
        merged_df.selectExpr("key", "least(id, 1000)", "value", "action")
    ) == [
        *((key, key, "old", "kept") for key in range(900)),
        *((key, key, "new", "updated") for key in range(900, 1000)),
        *((key, 1000, "new", "inserted") for key in range(1000, 1100)),
    ]


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory):
    # Synthetic page: one listing preceded by a very long HTML comment.
    html = (
        f'<!--{"x" * 2 * MB}--><div class="list-container"><a><p class="tw-text-ellipsis">Opole</p>'
        "<posting-item-tags><span>9000 PLN</span></posting-item-tags></a></div>"
    )
    pages = [(n, 1, dt.date(2023, 5, 5), "data analyst", n + 1, html) for n in range(8)]
    return write_tables(tmp_path_factory.mktemp("long"), offer_pages=pages)


@pytest.mark.parametrize(
    "name, rows",
    [
        ("offer_salary_model", 8),
        ("stream_offer_counts", 1),
        ("offers_history_merge", 1),
        ("offers_count_by_city", 1),
        ("offers_clean", 8),
    ],
)
def test_pages_reach_python_in_small_batches(
    untuned, monkeypatch, long_pages_dir, name, rows
):
    dataframe_class = type(untuned.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 7 * MB:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_with_size_check)
    assert len(get_all_jobs()[name](untuned, long_pages_dir).collect()) == rows


@pytest.mark.parametrize(
    "name, rows",
    [
        ("stream_offer_counts", 1),
        ("offers_history_merge", 1),
        ("offers_count_by_city", 1),
        ("offers_clean", 8),
    ],
)
def test_page_batches_stay_small_with_high_session_limit(
    untuned, monkeypatch, long_pages_dir, name, rows
):
    untuned.conf.set(ARROW_BATCH_BYTES_KEY, "64m")
    test_pages_reach_python_in_small_batches(
        untuned, monkeypatch, long_pages_dir, name, rows
    )


@pytest.mark.parametrize(
    "own, used",
    [
        *(
            (above_cap, "4m")
            for above_cap in ["1g", "64MB", "4097k", "4194305", "67108864b"]
        ),
        *(
            (within_cap, within_cap)
            for within_cap in ["1M", "512kb", "4194304", "100b"]
        ),
    ],
)
def test_html_extraction_caps_arrow_batch_limit(untuned, own, used):
    untuned.conf.set(ARROW_BATCH_BYTES_KEY, own)
    extract_html_records(untuned.sql("SELECT '' AS html"), "html", LISTING_LAYOUT)
    assert untuned.conf.get(ARROW_BATCH_BYTES_KEY) == used


def test_page_batches_stay_small_when_limit_is_raised_before_collect(
    untuned, monkeypatch, long_pages_dir
):
    dataframe_class = type(untuned.range(0))
    original_collect = dataframe_class.collect

    def collect_with_raised_limit(df):
        untuned.conf.set(ARROW_BATCH_BYTES_KEY, "64m")
        return original_collect(df)

    monkeypatch.setattr(dataframe_class, "collect", collect_with_raised_limit)
    test_pages_reach_python_in_small_batches(
        untuned, monkeypatch, long_pages_dir, "offers_count_by_city", 1
    )


@pytest.mark.parametrize("rows_per_batch", [1, 7, 10_000])
def test_pages_are_fully_parsed_across_batch_boundaries(untuned, rows_per_batch):
    untuned.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    # Synthetic data: long titles with line breaks and characters of every UTF-8 byte length.
    titles = ["a" + "\r\nł\u2028\0😀z" * repeats for repeats in (0, 70, 900)]
    render_page = (
        '<div class="list-container"><a><p class="posting-title__position">{}'.format
    )
    html_pages = [None, *map(render_page, titles), "", "<p>" * 400]
    duplicated_rows = [row for row in enumerate(html_pages) for _ in range(2)]
    pages_df = untuned.createDataFrame(duplicated_rows, "id int, html string").coalesce(
        1
    )
    parsed_df = extract_html_records(pages_df, "html", LISTING_LAYOUT).select(
        "id", "records.name"
    )
    expected = [None, *([title] for title in titles), None, None]
    assert parsed_df.collect() == [row for row in enumerate(expected) for _ in range(2)]


def test_spread_skips_shuffle_when_scan_uses_most_cores(spark):
    num_partitions = spark.sparkContext.defaultParallelism // 2 + 1
    assert "Exchange" not in get_executed_plan(
        spread(spark.range(99, numPartitions=num_partitions), "id")
    )


def test_write_csv_splits_large_partition_into_multiple_files(spark, tmp_path):
    write_csv(spark.range(300_000, numPartitions=1), str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 2
    assert (
        read_csv(spark, str(tmp_path), {"id": "bigint"}).distinct().count() == 300_000
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "last, is_split", [("plain", True), ("a\n1,b", False), ("a\rb", False)]
)
def test_read_csv_splits_large_file_unless_it_has_multiline_values(
    spark, configure, tmp_path, line_end, last, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    rows = list(
        enumerate(["NA", " Łódź ", 'a, "b"', '"', "c\\", "#", None] * 100 + [last])
    )
    with (tmp_path / "rows.csv").open("w", encoding="utf-8", newline="") as file:
        records = [("", "N", "TEXT"), *((n, n, text) for n, text in rows)]
        csv.writer(file, lineterminator=line_end).writerows(records)
    df = read_csv(spark, str(tmp_path), {"n": "bigint", "text": "string"})
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert df.count() == len(rows)
    assert collect_sorted_tuples(df) == rows


def test_reporting_flights_are_partitioned_by_year_without_sorting(untuned, tmp_path):
    flights = [{"id": n, "year": 2019 + n % 2, "cancelled": 0.0} for n in range(4)]
    data_dir = write_tables(tmp_path, flight=flights, airport_list=[])
    namespace = make_unique_name("years")
    result_df = get_all_jobs()["reporting_build"](
        untuned, data_dir, namespace=namespace
    )
    assert collect_sorted_tuples(result_df.select("id", "year")) == [
        (0, 2019),
        (1, 2020),
        (2, 2019),
        (3, 2020),
    ]
    plan = (
        untuned.sql(f"EXPLAIN INSERT INTO {namespace}.flight TABLE {namespace}.flight")
        .first()
        .plan
    )
    assert "WriteFiles" in plan and "Sort " not in plan
