"""Test the offer jobs against plain Python reference results built from an independent parser."""

import datetime as dt
import json
import math
from collections import defaultdict
from statistics import mean, median
from types import SimpleNamespace

import pytest

from tallyfold.offers import history, jobs, snapshots
from tallyfold.plans.jobs import offer_study_run
from tallyfold.sources.snapshots import DatedSnapshots
from tallyfold.sources.tables import read_table
from tallyfold.sources.versions import VersionedTables
from tallyfold.streaming.jobs import stream_offer_counts
from tests import html_tree
from tests.awkward import build_listing_html
from tests.support import (
    assert_same_rows,
    collect_dicts,
    append_table_file,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)

ROLES = ["data analyst", "data engineer", "data scientist"]
OFFER_COLUMNS = (
    "page_id position run_date job name company location salary_low salary_high"
)
RUN_DATE = dt.date(2023, 5, 20)
# Synthetic page with a single listing.
SINGLE_LISTING_HTML = f'<div class="list-container">{build_listing_html("Analyst", "9 000 PLN", "Warsaw")}</div>'


def cleaned(offer):
    name, location = (
        offer[field] and offer[field].lower() for field in ("name", "location")
    )
    return offer | {
        "name": name,
        "location": {"warsaw": "warszawa", "wroclaw": "wrocław"}.get(
            location, location
        ),
        "salary_avg": (offer["salary_low"] + offer["salary_high"]) / 2,
        "is_senior": int("senior" in (name or "")),
    }


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def board(request):
    data_dir = request.getfixturevalue(request.param)
    pages = [
        page | {"listings": html_tree.listings(page["html"])}
        for page in read_table_rows(data_dir, "offer_pages")
    ]
    extracted = [
        page | listing | html_tree.salary(listing["salary"]) | {"position": position}
        for page in pages
        for position, listing in enumerate(page["listings"] or [], 1)
    ]
    offers = [
        cleaned(offer) for offer in extracted if offer["salary_currency"] == "PLN"
    ]
    offers.sort(
        key=lambda offer: [offer[name] for name in ("search_id", "page", "page_id")]
    )
    on_site = [offer for offer in offers if offer["location"] not in (None, "zdalnie")]
    return SimpleNamespace(
        dir=data_dir, pages=pages, extracted=extracted, offers=offers, on_site=on_site
    )


def select_fields(row, columns, **extra_fields):
    return {name: row[name] for name in columns.split()} | extra_fields


def group_rows(rows, key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(select_fields(row, key_columns).values())].append(row)
    return [
        (select_fields(members[0], key_columns), members) for members in groups.values()
    ]


def values(rows, column):
    return [row[column] for row in rows]


def test_extract(spark, board, tmp_path):
    expected = [
        select_fields(offer, " ".join(snapshots.EXTRACTED_SCHEMA))
        for offer in board.extracted
    ]
    assert_same_rows(
        jobs.offers_extract(spark, board.dir, output_dir=str(tmp_path)), expected
    )
    report = json.loads((tmp_path / "reports" / "offers_extract.json").read_text())
    assert report == {"records": len(expected)}


def test_clean(spark, board):
    expected = [
        select_fields(offer, " ".join(snapshots.CLEANED_SCHEMA))
        for offer in board.offers
    ]
    assert_same_rows(jobs.offers_clean(spark, board.dir), expected)


def test_foreign_currency(spark, board):
    columns = (
        "page_id position job name location salary_low salary_high salary_currency"
    )
    expected = [
        select_fields(offer, columns)
        for offer in board.extracted
        if offer["salary_currency"] != "PLN"
    ]
    assert_same_rows(jobs.offers_foreign_currency(spark, board.dir), expected)


def test_detects_end_of_pagination(spark, board):
    expected = []
    for search, pages in group_rows(board.pages, "search_id job"):
        end_page = min(
            (page["page"] for page in pages if page["listings"] is None), default=None
        )
        for page in pages:
            flags = {
                "has_container": page["listings"] is not None,
                "end_page": end_page,
            }
            expected.append(
                search
                | select_fields(
                    page, "page_id page", kept=not end_page or page["page"] < end_page
                )
                | flags
            )
    assert_same_rows(jobs.offer_pages_with_listings(spark, board.dir), expected)


def test_counts_by_job_and_city(spark, board):
    above_threshold = [offer for offer in board.offers if offer["salary_avg"] > 5000]
    by_job = [
        key | {"offers": len(offers)}
        for key, offers in group_rows(above_threshold, "run_date job")
    ]
    by_city = [
        key | {"offers": len(offers)}
        for key, offers in group_rows(board.on_site, "run_date location")
    ]
    assert_same_rows(jobs.offers_count_by_job(spark, board.dir), by_job)
    assert_same_rows(jobs.offers_count_by_city(spark, board.dir), by_city)


def test_salary_histogram(spark, board):
    def is_in_bin(salary, lo):
        return lo <= salary < lo + 500 or salary == lo + 500 == 29500

    expected = [
        job
        | {
            "bin_lo": lo,
            "bin_hi": lo + 500,
            "offers": sum(is_in_bin(offer["salary_avg"], lo) for offer in offers),
        }
        for job, offers in group_rows(board.offers, "job")
        for lo in range(5000, 29500, 500)
    ]
    assert_same_rows(jobs.offers_salary_histogram(spark, board.dir), expected)


def test_pay_extremes(spark, board):
    cases = [
        ("highest", "run_date", "salary_high", max),
        ("cheapest", "run_date job", "salary_low", min),
    ]
    expected = [
        select_fields(offer, OFFER_COLUMNS, kind=kind)
        for kind, key_columns, salary_column, agg_func in cases
        for _, offers in group_rows(board.offers, key_columns)
        for offer in offers
        if offer[salary_column] == agg_func(values(offers, salary_column))
    ]
    assert_same_rows(jobs.offers_pay_extremes(spark, board.dir), expected)


def test_preserves_source_order(spark, as_if_large, board):
    numbered = [
        pair
        for _, offers in group_rows(board.offers, "run_date job")
        for pair in enumerate(offers)
    ]
    series = [
        select_fields(offer, "run_date job page_id position salary_avg", seq=n)
        for n, offer in numbered
    ]
    first_offers = [
        select_fields(offer, OFFER_COLUMNS, place=n + 1)
        for n, offer in numbered
        if n < 5
    ]
    assert_same_rows(jobs.offers_salary_series(spark, board.dir), series)
    assert_same_rows(jobs.offers_first_per_job(spark, board.dir), first_offers)


def test_salary_bands(spark, as_if_large, board):
    bands = [
        key
        | {
            "offers": len(offers),
            "median_low": median(values(offers, "salary_low")),
            "median_high": median(values(offers, "salary_high")),
            "mean_salary": mean(values(offers, "salary_avg")),
        }
        for key, offers in group_rows(board.offers, "job is_senior")
    ]
    non_senior_means = {
        band["job"]: band["mean_salary"] for band in bands if not band["is_senior"]
    }
    for band in bands:
        baseline = non_senior_means.get(band["job"])
        band["vs_regular"] = 100 * band["mean_salary"] / baseline if baseline else None
    assert_same_rows(jobs.offers_salary_bands(spark, board.dir), bands)


def test_full_team_cities_and_team_cost(spark, board):
    cities, costs = [], []
    for city, offers in group_rows(board.on_site, "run_date location"):
        salary_lows = [
            [offer["salary_low"] for offer in offers if offer["job"] == role]
            for role in ROLES
        ]
        if all(salary_lows):
            min_salaries = dict(
                zip(
                    ("analyst_low", "engineer_low", "scientist_low"),
                    map(min, salary_lows),
                )
            )
            cities.append(city | {"offers": sum(map(len, salary_lows))})
            costs.append(
                city | min_salaries | {"team_cost": sum(min_salaries.values())}
            )
    costs.sort(key=lambda city: (city["team_cost"], city["location"]))
    ranked = [
        city | {"position": n}
        for _, daily_costs in group_rows(costs, "run_date")
        for n, city in enumerate(daily_costs, 1)
    ]
    assert_same_rows(jobs.offers_full_team_cities(spark, board.dir), cities)
    assert_same_rows(jobs.offers_team_cost(spark, board.dir), ranked)


def test_history_merge(spark, board):
    expected = []
    for offer_key, offers in group_rows(board.offers, "job name company location"):
        run_dates = set(values(offers, "run_date"))
        latest = max(
            offers,
            key=lambda offer: (offer["run_date"], offer["page_id"], offer["position"]),
        )
        date_stats = {
            "first_seen": min(run_dates),
            "last_seen": max(run_dates),
            "days_seen": len(run_dates),
        }
        expected.append(
            offer_key | date_stats | select_fields(latest, "salary_low salary_high")
        )
    assert_same_rows(jobs.offers_history_merge(spark, board.dir), expected)


def test_streaming_counts_after_restart(spark, board, tmp_path):
    expected = []
    for key, pages in group_rows(board.pages, "run_date job"):
        offers = [
            offer
            for offer in board.offers
            if select_fields(offer, "run_date job") == key
        ]
        metrics = {
            "pages": len(pages),
            "listings": sum(len(page["listings"] or []) for page in pages),
            "pln_offers": len(offers),
            "lowest_salary": min(values(offers, "salary_low"), default=None),
            "highest_salary": max(values(offers, "salary_high"), default=None),
        }
        expected.append(key | metrics)
    for offset in (1, 0):
        append_table_file(tmp_path / "in", "offer_pages", board.pages[offset::2])
        counts = stream_offer_counts(
            spark, str(tmp_path / "in"), output_dir=str(tmp_path / "out")
        )
    assert_same_rows(counts, expected)


def test_history_merge_is_independent_of_date_order(spark, awkward_dir, tmp_path):
    pages = read_table(spark, awkward_dir, "offer_pages")
    tables = VersionedTables(spark, str(tmp_path))
    for day in (21, 19, 20, 19):
        history.merge_pages(tables, pages.filter(f"day(run_date) = {day}"))
    assert_same_rows(
        history.read_history(tables), jobs.offers_history_merge(spark, awkward_dir)
    )


def test_incremental_history_merge_parses_only_late_arriving_pages(
    spark, awkward_dir, tmp_path
):
    pages = read_table_rows(awkward_dir, "offer_pages")
    output_dir = str(tmp_path / "out")
    initial_dir = write_tables(tmp_path / "a", offer_pages=pages[::2])
    jobs.offers_history_merge(spark, initial_dir, output_dir=output_dir)
    # If the already merged pages were reparsed, this listing would appear in the history.
    pages[::2] = [page | {"html": SINGLE_LISTING_HTML} for page in pages[::2]]
    full_dir = write_tables(tmp_path / "b", offer_pages=pages)
    for _ in range(2):
        merged = jobs.offers_history_merge(spark, full_dir, output_dir=output_dir)
    assert_same_rows(merged, jobs.offers_history_merge(spark, awkward_dir))
    assert len(list((tmp_path / "out" / "history").iterdir())) == 3


@pytest.mark.parametrize("store", [jobs.offers_extract, jobs.offers_clean])
def test_jobs_can_query_snapshot_by_run_date(spark, awkward_dir, tmp_path, store):
    store(spark, awkward_dir, output_dir=str(tmp_path))
    for job in (
        jobs.offers_salary_series,
        jobs.offers_first_per_job,
        jobs.offers_count_by_city,
    ):
        expected = [
            row
            for row in collect_dicts(job(spark, awkward_dir))
            if row["run_date"] == RUN_DATE
        ]
        assert expected
        assert_same_rows(job(spark, str(tmp_path), run_date=RUN_DATE), expected)
    assert_same_rows(
        *(jobs.offers_team_cost(spark, str(path)) for path in (tmp_path, awkward_dir))
    )


def test_study_writes_results_per_run_date(spark, awkward_dir, tmp_path):
    checksum_columns = {
        **dict.fromkeys(
            ["count_by_job", "count_by_city", "salary_histogram"], "offers"
        ),
        **dict.fromkeys(["foreign_currency", "pay_extremes"], "salary_low"),
        **{
            "salary_bands": "median_low",
            "team_cost": "team_cost",
            "salary_series": "salary_avg",
        },
    }
    totals = collect_sorted_tuples(
        offer_study_run(spark, awkward_dir, output_dir=str(tmp_path))
    )
    other_date_files = {
        path for path in tmp_path.rglob("*.csv") if str(RUN_DATE) not in str(path)
    }
    rerun_totals = collect_sorted_tuples(
        offer_study_run(
            spark, str(tmp_path), run_date=RUN_DATE, output_dir=str(tmp_path)
        )
    )
    assert len(totals) == 3 * 8 and rerun_totals == [
        row for row in totals if row[0] == RUN_DATE
    ]
    assert other_date_files < set(tmp_path.rglob("*.csv"))

    for _, name, row_count, total in rerun_totals:
        result_df = getattr(jobs, name)(spark, awkward_dir, run_date=RUN_DATE)
        stored = DatedSnapshots(
            str(tmp_path / name), dict(result_df.dtypes) | {"run_date": "date"}
        )
        rows, column = (
            collect_dicts(result_df),
            checksum_columns[name.removeprefix("offers_")],
        )
        assert_same_rows(stored.read(spark, RUN_DATE).select(result_df.columns), rows)
        assert row_count == len(rows)
        assert total == sum(
            (row.get("seq", 0) + 1) * (row[column] or 0) for row in rows
        )


def test_study_handles_empty_input(spark, empty_dir):
    assert offer_study_run(spark, empty_dir).collect() == []


def test_rerun_overwrites_only_snapshots_for_its_run_dates(
    spark, awkward_dir, tmp_path
):
    pages = read_table_rows(awkward_dir, "offer_pages")
    output_dir = str(tmp_path / "out")
    rerun_pages = [page for page in pages if page["run_date"] == dt.date(2023, 5, 20)][
        ::2
    ]
    other_pages = [page for page in pages if page["run_date"] != dt.date(2023, 5, 20)]
    jobs.offers_clean(spark, awkward_dir, output_dir=output_dir)
    rerun_df = jobs.offers_clean(
        spark,
        write_tables(tmp_path / "a", offer_pages=rerun_pages),
        output_dir=output_dir,
    )
    assert_same_rows(
        rerun_df,
        jobs.offers_clean(
            spark, write_tables(tmp_path / "b", offer_pages=rerun_pages + other_pages)
        ),
    )


def write_files(directory, names, text=SINGLE_LISTING_HTML):
    for name in names:
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_imports_html_files_into_page_table(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "saved", ["data analyst_1.html", "data analyst_2.html"]
    )
    jobs.offer_page_files_import(
        spark, source_dir, run_date=RUN_DATE, output_dir=str(tmp_path)
    )
    assert collect_sorted_tuples(jobs.offers_count_by_city(spark, str(tmp_path))) == [
        (RUN_DATE, "warszawa", 2)
    ]


def test_incremental_import_adds_only_new_files_and_preserves_id_order(spark, tmp_path):
    misnamed = [
        "2023-02-30/7/a_1.html",
        f"{RUN_DATE}/7/index.html",
        f"{RUN_DATE}/x/a_1.html",
        "notes.txt",
    ]
    initial_files = [f"{RUN_DATE}/7/c++ łowca_x_{page}.html" for page in (2, 10)]
    source_dir = write_files(tmp_path / "saved", initial_files + misnamed, "a\r\nb")
    before = collect_sorted_tuples(
        jobs.offer_page_files_import(spark, source_dir, output_dir=str(tmp_path))
    )
    assert [row[1:] for row in before] == [
        (7, RUN_DATE, "c++ łowca_x", n, "a\r\nb") for n in (2, 10)
    ]

    write_files(
        tmp_path / "saved",
        [f"{RUN_DATE}/7/c++ łowca_x_1.html", f"{RUN_DATE}/6/other_5.html"],
    )
    after = collect_sorted_tuples(
        jobs.offer_page_files_import(spark, source_dir, output_dir=str(tmp_path))
    )
    assert [row[4] for row in after] == [1, 2, 10, 5] and after[1:3] == before
    rejected = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "misnamed_files"))
    )
    assert [path.split("/saved/")[1] for (path,) in rejected] == misnamed


def test_page_digests(spark, tmp_path):
    digests = jobs.offer_page_files_read(
        spark, write_files(tmp_path, ["7/ml_3.html"], "abc")
    )
    expected_sha256 = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert collect_sorted_tuples(digests) == [(7, "ml", 3, 3, expected_sha256)]


def test_every_offer_has_finite_prediction(spark, board):
    predictions = jobs.offer_salary_model(spark, board.dir).collect()
    assert len({(row.page_id, row.position) for row in predictions}) == len(
        board.extracted
    )
    assert sum(row.split != "unpriced" for row in predictions) == len(board.offers)
    assert all(math.isfinite(row.predicted) for row in predictions)


def test_salary_model_beats_mean_baseline_on_test_split(spark, sample_dir, tmp_path):
    predictions = jobs.offer_salary_model(
        spark, sample_dir, output_dir=str(tmp_path)
    ).collect()
    baseline = mean(row.salary_avg for row in predictions if row.split == "train")
    test_rows = [row for row in predictions if row.split == "test"]
    mae = mean(abs(row.predicted - row.salary_avg) for row in test_rows)
    assert mae < 0.6 * mean(abs(baseline - row.salary_avg) for row in test_rows)
    report = json.loads((tmp_path / "reports" / "held_out_error.json").read_text())
    assert report["mean_absolute_error"] == pytest.approx(mae)
