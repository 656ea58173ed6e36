"""Extract job listings from saved search result pages and clean them."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.text import parse_money_range, recode
from tallyfold.operators.columns import flatten_structs
from tallyfold.operators.html_records import (
    ElementSelector,
    RecordLayout,
    extract_html_records,
)
from tallyfold.operators.joins import lookup
from tallyfold.operators.partitioning import spread
from tallyfold.sources.parquet import materialize

# Selectors for a listing and its fields in the job board's HTML.
LISTING_LAYOUT = RecordLayout(
    container=ElementSelector("div", css_class="list-container"),
    record_tag="a",
    fields={
        "name": ElementSelector(css_class="posting-title__position"),
        "company": ElementSelector(css_class="posting-title__company"),
        "technology": ElementSelector("a", ancestor="posting-item-tag"),
        "location": ElementSelector(css_class="tw-text-ellipsis"),
        "salary": ElementSelector("span", parent="posting-item-tags"),
    },
)

HOME_CURRENCY = "PLN"
# Maps foreign spellings of city names to their local spellings.
CITY_ALIASES = {"warsaw": "warszawa", "wroclaw": "wrocław"}


def _with_records(pages: DataFrame, layout: RecordLayout) -> DataFrame:
    # Keep consecutive pages in the same partition so each task writes to few dated snapshots.
    return extract_html_records(spread(pages, F.expr("page_id div 8")), "html", layout)


def compute_page_digests(pages: DataFrame) -> DataFrame:
    """Return each page's length and SHA-256 digest, for comparing two copies of a crawl."""
    digests = ("bigint(length(html)) AS characters", "sha2(html, 256) AS sha256")
    return pages.selectExpr("search_id", "job", "page", *digests)


def flag_pagination_end(pages: DataFrame) -> DataFrame:
    """Flag pages as ``kept`` if they precede their search's first page with no listing container."""
    search_key = ["search_id", "job"]
    parsed = _with_records(pages, LISTING_LAYOUT._replace(fields={}))
    has_container = F.col("records").isNotNull().alias("has_container")
    # Materialize so the two uses below do not each read the HTML.
    flags = materialize(parsed.select("page_id", *search_key, "page", has_container))
    end_pages = (
        flags.filter("NOT has_container")
        .groupBy(search_key)
        .agg(F.min("page").alias("end_page"))
    )
    is_before_end = F.expr("end_page IS NULL OR page < end_page")
    return lookup(flags, end_pages, search_key).withColumn("kept", is_before_end)


def extract_offers(
    pages: DataFrame,
    fields: Collection[str] | None = None,
    keep_empty_pages: bool = False,
) -> DataFrame:
    """Return one row per listing with its page columns, ``position``, fields and salary.

    If ``fields`` is given, only those fields and the salary are parsed; the others are null. With
    ``keep_empty_pages``, a page without listings produces one row with a null ``position``.
    """
    skipped = (
        set() if fields is None else LISTING_LAYOUT.fields.keys() - {*fields, "salary"}
    )
    selectors = {
        name: selector
        for name, selector in LISTING_LAYOUT.fields.items()
        if name not in skipped
    }
    explode = F.posexplode_outer if keep_empty_pages else F.posexplode
    parsed = _with_records(pages, LISTING_LAYOUT._replace(fields=selectors))
    offers = parsed.select(
        "*", explode("records").alias("index", "listing")
    ).selectExpr(
        *pages.drop("html").columns,
        "index + 1 AS position",
        *(
            f"string(NULL) AS {n}" if n in skipped else f"listing.{n}"
            for n in LISTING_LAYOUT.fields
        ),
    )
    return flatten_structs(
        offers.withColumn("salary", parse_money_range(F.col("salary")))
    )


def foreign_offers(offers: DataFrame, currency: str = HOME_CURRENCY) -> DataFrame:
    """Return the offers that cleaning drops: those in other currencies or without a salary."""
    salary_columns = ("salary_low", "salary_high", "salary_currency")
    foreign = offers.filter(~F.col("salary_currency").eqNullSafe(currency))
    return foreign.select(
        "page_id", "position", "run_date", "job", "name", "location", *salary_columns
    )


def clean_offers(
    offers: DataFrame,
    currency: str | None = HOME_CURRENCY,
    aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Filter by currency (unless None), normalize titles and cities, add mean salary and seniority."""
    if currency is not None:
        offers = offers.filter(F.col("salary_currency") == currency)
    return offers.withColumns(
        {
            "name": F.lower("name"),
            "location": recode(F.lower("location"), aliases),
            "salary_avg": F.expr("(salary_low + salary_high) / 2"),
            "is_senior": F.expr("if(contains(lower(name), 'senior'), 1, 0)"),
        }
    )
