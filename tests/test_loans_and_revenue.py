"""Test the loan and revenue jobs against hand-computed results."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyfold.loans import jobs as loans
from tallyfold.revenue import jobs as revenue
from tallyfold.sources.folders import make_unique_name
from tests.support import collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def shared_account_dir(tmp_path_factory):
    """Write six loans on one account, with an owner born in 1990 and a user born in 1991."""
    return write_tables(
        tmp_path_factory.mktemp("bank"),
        loan=[(n, 1, None, Decimal(200), Decimal(10), "A", 1) for n in range(6)],
        disp=[
            (1, 1, 1, "OWNER", 7, dt.date(1996, 2, 29)),
            (2, 2, 1, "USER", None, None),
        ],
        bank_client=[
            (1, "F", dt.date(1990, 12, 31), 1, "Alt", "north"),
            (2, "M", dt.date(1991, 1, 1), 1, "Alt", "north"),
        ],
    )


def test_account_user_is_screened_but_not_counted_as_borrower(
    spark, shared_account_dir
):
    assert collect_sorted_tuples(
        loans.loans_repayment_by_gender(spark, shared_account_dir)
    ) == [("F", 6, 0, 100)]
    borrower_age_df = loans.loans_borrower_age(spark, shared_account_dir, run_year=2030)
    assert collect_sorted_tuples(borrower_age_df) == [("F", 6, 40)]
    assert collect_sorted_tuples(loans.clients_screen(spark, shared_account_dir)) == [
        (2, 6, 1140)
    ]


def test_expired_cards_refresh_overwrites_previous_run(
    spark, shared_account_dir, tmp_path
):
    output_options = {
        "output_dir": str(tmp_path),
        "namespace": make_unique_name("bank"),
    }
    expired_df = loans.cards_expired_refresh(
        spark, shared_account_dir, as_of=dt.date(1999, 3, 1), **output_options
    )
    assert collect_sorted_tuples(expired_df) == [(1, 7, dt.date(1999, 2, 28), "north")]
    loans.cards_expired_refresh(
        spark, shared_account_dir, as_of=dt.date(1999, 2, 28), **output_options
    )
    assert spark.table(f"{output_options['namespace']}.cards_at_expiration").isEmpty()


def test_ranking_distinguishes_means_beyond_double_precision(spark, tmp_path):
    large_amount = Decimal("9000000000000000.00")
    amounts = [
        (1, large_amount),
        (1, Decimal("0.01")),
        (2, large_amount),
        (2, Decimal("0.00")),
    ]
    rows = [
        (n, account, None, amount, None, "A", None)
        for n, (account, amount) in enumerate(amounts)
    ]
    ranking_df = loans.loans_account_ranking(spark, write_tables(tmp_path, loan=rows))
    assert collect_sorted_tuples(ranking_df.select("position", "loan_id")) == [
        (1, 2),
        (2, 0),
        (3, 1),
        (4, 3),
    ]


@pytest.fixture(scope="module")
def five_actors_dir(tmp_path_factory):
    actors = list(enumerate(map(Decimal, (30, 10, 100, 40, 20))))
    return write_tables(
        tmp_path_factory.mktemp("actors"), actor_analytics=[*actors, (9, None)]
    )


@pytest.mark.parametrize("from_top, first", [(True, (2, 50)), (False, (1, 5))])
def test_revenue_share_of_first_actor_quintile(spark, five_actors_dir, from_top, first):
    segments_df = revenue.revenue_segments(spark, five_actors_dir, from_top=from_top)
    assert collect_sorted_tuples(
        segments_df.filter("segment = '20%'").select("actor_id", "segment_share")
    ) == [first]


def test_shares_are_sorted_descending_with_nulls_last(spark, five_actors_dir):
    shares = [
        row.share for row in revenue.revenue_share(spark, five_actors_dir).collect()
    ]
    assert shares == [50, 20, 15, 10, 5, None]
