"""Test record parsing on single pages. All HTML is synthetic, and some is deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.offers.extract import LISTING_LAYOUT
from tallyfold.operators.html_records import parse_page_records
from tests import html_tree
from tests.awkward import build_listing_html

CONTAINER = '<div class="list-container">'
FRAGMENTS = [
    *[CONTAINER + "<a>", "<a href='x>y'>", "</a>", "</A >"] * 2,
    "<DIV id=1 CLASS=list-container>",
    '<div class="list-container-empty" title="class=list-container">',
    '<div data-class="list-container">',
    '<h3 class="x\tposting-title__position">',
    "<span class='posting-title__company tw-text-ellipsis'>",
    '<img class="tw-text-ellipsis">',
    "<a href=/job/>",
    "<a/>",
    *(f"<{slash}{tag}>" for tag in ("div", "span", "p") for slash in ("", "/")),
    *(f"<{slash}posting-item-{tag}>" for tag in ("tag", "tags") for slash in ("", "/")),
    "</h3>",
    "<br>",
    "<br />",
    f"<!-- {CONTAINER}<a> -->",
    "<!-- closed in the other way --!>",
    '<div class="list&#45;container"><a>',
    "<!DOCTYPE html>",
    *["Łódź", " ", "&nbsp;", "R&amp;D", "&#8211;", "1 < 2 > 0"],
]


def records(page):
    parsed = parse_page_records(page, LISTING_LAYOUT)
    return parsed and [
        {name: record.get(name) for name in LISTING_LAYOUT.fields} for record in parsed
    ]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=40).map("".join))
def test_matches_reference_tree_parser_on_arbitrary_markup(page):
    assert records(page) == html_tree.listings(page)


def test_fields_do_not_leak_between_adjacent_listings():
    first, second = records(
        f"{CONTAINER}<a></a>{build_listing_html('Analyst', '9 PLN', 'Łódź')}</div>"
    )
    assert set(first.values()) == {None}
    assert list(second.values()) == ["Analyst", "Acme", "SQL", "Łódź", "9 PLN"]


@pytest.mark.parametrize(
    "hiding",
    ["<SCRIPT a='>'>{}</script >", "<style>{}</style>", "<!--{}", "<script>{}"],
)
def test_ignores_markup_in_scripts_styles_and_comments(hiding):
    assert records(hiding.format(f"{CONTAINER}<a></a></div>")) is None


def test_empty_container_returns_empty_list():
    assert records(CONTAINER) == []


@pytest.mark.parametrize(
    "junk", ["<p>", "<p></i>", "<a b='", "<!--", "<", "<script ", "<a "]
)
def test_parses_long_malformed_markup_in_linear_time(junk):
    start_time = time.process_time()
    assert len(records(f"{CONTAINER}<a></a></div>{junk * 100_000}")) == 1
    assert time.process_time() - start_time < 10
