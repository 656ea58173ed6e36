"""Flight delay rates and durations by calendar, distance, aircraft and weather.

``flights`` arguments hold the in-scope flights, optionally with outliers trimmed.
``delay_counts`` arguments hold pre-aggregated counts, so aircraft and weather are joined per
group rather than per flight. When given, ``weight`` names a frequency column holding the number
of identical flights that each row of ``flights`` represents.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.flights.lookups import with_manufacture_year, with_origin_weather
from tallyfold.flights.selection import (
    DATE_PART_COLUMNS,
    OUTLIER_PERCENTILE,
    aggregate_delay_rates,
    is_weekend,
    count_delays,
    with_date,
    with_delay_rate,
)
from tallyfold.flights.stages import DISTANCE_BINS, MANUFACTURE_PERIODS
from tallyfold.functions.bins import Bins
from tallyfold.functions.dates import MONTH_NAMES, WEEKDAY_NAMES, calendar_label
from tallyfold.functions.numbers import (
    fahrenheit_to_celsius,
    percent_of,
    round_half_even,
)
from tallyfold.operators.aggregates import count_rows
from tallyfold.operators.columns import union_with_label
from tallyfold.operators.distribution import describe, histogram, sample_n, summarize
from tallyfold.operators.joins import lookup, fill_missing_keys
from tallyfold.operators.ordering import summary_row_number
from tallyfold.sources.parquet import materialize

MEASURES = ["dep_delay", "distance"]
# Fixed delay cutoff in minutes, used by the analysis as a proxy for the 95th percentile.
LONG_DELAY_MINUTES = 81
# A manufacture year is flagged as busy when its flight count exceeds this threshold.
BUSY_YEAR_FLIGHTS = 10_000
SAMPLE_SIZE = 10_000
# Delay causes are recorded for arrivals at least LATE_ARRIVAL_MINUTES late.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
LATE_ARRIVAL_MINUTES = 15


def delay_distance_stats(flights: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute summary statistics for delay and distance in a single scan."""
    unpivoted = flights.unpivot(weight or [], MEASURES, "measure", "value")
    stats = describe(unpivoted, "value", by=["measure"], weight=weight)
    return fill_missing_keys(stats, "measure", F.lit(MEASURES), zeros=["n"])


def delay_histograms(
    flights: DataFrame, max_delay: int = LONG_DELAY_MINUTES, weight: str | None = None
) -> DataFrame:
    """Build ten-minute-bin histograms of ``all``, ``positive`` and ``trimmed`` positive delays."""
    delay = F.col("dep_delay")
    variants = {
        "all": (delay, Bins(0, 1990, 10)),
        "positive": (delay, Bins(1, 2001, 10)),
        "trimmed": (
            F.when(delay <= max_delay, delay),
            Bins(1, 1 + 10 * ceil(max_delay / 10), 10),
        ),
    }
    value_counts = flights.groupBy("dep_delay").agg(count_rows(weight).alias("count"))
    histograms = {
        name: histogram(value_counts, value, bins, "flights", weight="count")
        for name, (value, bins) in variants.items()
    }
    return union_with_label("variant", histograms)


def delay_by_calendar(flights: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the delay rate overall, by month, by weekday, and for weekends versus other days."""
    delay_counts = count_delays(
        flights, "month", "day_of_week", weight=weight
    ).withColumns(
        {
            "month_name": calendar_label(F.col("month"), MONTH_NAMES),
            "weekday_name": calendar_label(F.col("day_of_week"), WEEKDAY_NAMES),
            "weekend": is_weekend(),
        }
    )
    buckets = delay_counts.selectExpr(
        """stack(4,
            'overall', 0L, 'All flights',
            'month', month, month_name,
            'weekday', day_of_week, weekday_name,
            'weekend', bigint(weekend), if(weekend, 'Weekend', 'Other days')
        ) AS (breakdown, bucket, label)""",
        "flights",
        "delayed",
    )
    rates = aggregate_delay_rates(
        buckets.filter("bucket IS NOT NULL"), "breakdown", "bucket", "label"
    )
    return rates.withColumn("on_time", 1 - F.col("delays"))


def delay_length_by_weekday(flights: DataFrame) -> DataFrame:
    """Summarize the delay duration of delayed flights by weekday and overnight flag."""
    delayed_flights = flights.filter("is_delayed AND day_of_week IS NOT NULL")
    delayed_flights = delayed_flights.withColumn(
        "overnight", F.expr("crs_arr_time < crs_dep_time")
    )
    return summarize(
        delayed_flights, "dep_delay", [50, 95], by=["day_of_week", "overnight"]
    ).selectExpr(
        "day_of_week",
        "overnight",
        "n AS delayed",
        "mean AS mean_delay",
        "p50 AS median_delay",
        "p95 AS p95_delay",
        "max AS max_delay",
    )


def arrival_delay_causes(flights: DataFrame) -> DataFrame:
    """Compute late arrivals, delay minutes and share of minutes by month, carrier and cause.

    Null or negative minutes count as zero. Delay not attributed to any cause is ``unexplained``.
    """
    group_cols = ["year", "month", "op_unique_carrier"]
    minutes = {
        cause: F.greatest(f"{cause}_delay", F.lit(0.0)) for cause in DELAY_CAUSES
    }
    minutes["unexplained"] = F.greatest(
        F.col("arr_delay_new") - sum(minutes.values()), F.lit(0.0)
    )
    cause_aggs = (
        F.struct(
            F.lit(cause).alias("cause"),
            F.count_if(value > 0).alias("flights"),
            F.sum(value).alias("minutes"),
        )
        for cause, value in minutes.items()
    )
    late_arrivals = flights.filter(F.col("arr_delay_new") >= LATE_ARRIVAL_MINUTES)
    cause_totals = late_arrivals.groupBy(group_cols).agg(
        F.array(*cause_aggs).alias("causes")
    )
    share = percent_of(
        F.col("minutes"), F.sum("minutes").over(Window.partitionBy(group_cols))
    )
    return cause_totals.select(*group_cols, F.inline("causes")).withColumn(
        "share", share
    )


def distance_delay_sample(
    flights: DataFrame, n: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample the distance and delay of ``n`` random flights for a scatter plot."""
    return sample_n(flights.select("id", "distance", "dep_delay"), "id", n, seed)


def delay_by_distance_bin(
    flights: DataFrame, bins: Bins = DISTANCE_BINS, weight: str | None = None
) -> DataFrame:
    """Compute the delay rate and mean distance per distance bin, including empty bins."""
    lower_edge = bins.right_closed(F.col("distance")).alias("bin_lo")
    weighted_distance = (
        F.col("distance") if weight is None else F.col("distance") * F.col(weight)
    )
    mean_distance = round_half_even(F.sum(weighted_distance) / count_rows(weight))
    rates = with_delay_rate(
        count_delays(flights, lower_edge, weight=weight, mean_distance=mean_distance)
    )
    metric_cols = ["flights", "delayed", "delays"]
    return fill_missing_keys(
        rates, "bin_lo", bins.lower_edges(), zeros=metric_cols
    ).selectExpr(
        "bin_lo", f"bin_lo + {bins.width} AS bin_hi", *metric_cols, "mean_distance"
    )


def delay_by_distance_group(flights: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the distance range and delay rate for each ``distance_group`` in the source data."""
    range_aggs = {"distance_min": F.min("distance"), "distance_max": F.max("distance")}
    return with_delay_rate(
        count_delays(flights, "distance_group", weight=weight, **range_aggs)
    )


def summarize_percentile_trim(
    flights: DataFrame, percentile: int = OUTLIER_PERCENTILE
) -> DataFrame:
    """Summarize the effect on each carrier of trimming delay or distance at a global percentile."""
    unpivoted = flights.unpivot("op_unique_carrier", MEASURES, "measure", "value")
    counts = materialize(unpivoted.groupBy(unpivoted.columns).count())
    cutoffs = summarize(counts, "value", [percentile], by=["measure"], weight="count")
    counts_with_cutoff = lookup(
        counts, cutoffs.selectExpr("measure", f"p{percentile} AS cutoff"), ["measure"]
    )
    agg_exprs = (
        "sum(if(value <= cutoff, count, 0)) AS kept",
        "sum(if(value > cutoff, count, 0)) AS dropped",
        "sum(if(value IS NULL, count, 0)) AS missing",
        "sum(if(value <= cutoff, value * count, 0)) AS kept_sum",
    )
    carrier_stats = counts_with_cutoff.groupBy(
        "measure", "op_unique_carrier", "cutoff"
    ).agg(*map(F.expr, agg_exprs))
    return carrier_stats.withColumn("mean_kept", F.try_divide("kept_sum", "kept")).drop(
        "kept_sum"
    )


def count_delays_by_aircraft(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Count flights and delays per tail number and join the aircraft's ``manufacture_year``."""
    return with_manufacture_year(count_delays(flights, "tail_num"), aircraft)


def delay_by_manufacture_year(
    delay_counts: DataFrame, busy_threshold: int = BUSY_YEAR_FLIGHTS, top_n: int = 5
) -> DataFrame:
    """Compute the delay rate per manufacture year, flagging busy years and ranking the busiest."""
    has_year = F.col("manufacture_year").isNotNull()
    rank = summary_row_number([has_year.desc(), F.desc("flights"), "manufacture_year"])
    derived_cols = {
        "busy": has_year & (F.col("flights") > busy_threshold),
        "top_position": F.when(has_year & (rank <= top_n), rank),
    }
    return aggregate_delay_rates(delay_counts, "manufacture_year").withColumns(
        derived_cols
    )


def delay_by_manufacture_period(
    delay_counts: DataFrame, bins: Bins = MANUFACTURE_PERIODS
) -> DataFrame:
    """Compute the delay rate per manufacture period. Unbinned years share a row with null bounds."""
    lower_edge = bins.right_closed(F.col("manufacture_year"))
    return aggregate_delay_rates(
        delay_counts,
        lower_edge.alias("bin_lo"),
        (lower_edge + bins.width).alias("bin_hi"),
    )


def count_delays_with_weather(
    flights: DataFrame, airport_list: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count flights and delays per origin and day, and join ``tmax``, ``prcp`` and ``snow``."""
    daily_counts = with_date(
        count_delays(flights, "origin_airport_id", *DATE_PART_COLUMNS)
    )
    return with_origin_weather(
        daily_counts, airport_list, weather, ["tmax", "prcp", "snow"]
    )


def temperature_stats(delay_counts: DataFrame) -> DataFrame:
    """Summarize the origin's daily maximum temperature in Fahrenheit, weighted by flight count."""
    return describe(delay_counts, "tmax", weight="flights")


def delay_by_temperature(delay_counts: DataFrame) -> DataFrame:
    """Compute the delay rate by daily maximum temperature, rounded to 0.1 degrees Celsius."""
    celsius = round_half_even(fahrenheit_to_celsius(F.col("tmax")), 1)
    return aggregate_delay_rates(
        delay_counts, celsius.try_cast("decimal(18,1)").alias("tmax_celsius")
    )


def delay_by_weather_condition(delay_counts: DataFrame) -> DataFrame:
    """Compute the delay rate by origin and weather condition (snow, rain, dry or unknown)."""
    condition = (
        F.when(F.col("snow") > 0, "snow")
        .when(F.col("prcp") > 0, "rain")
        .when(F.col("prcp") == 0, "dry")
        .otherwise("unknown")
    )
    valid_counts = delay_counts.filter("origin_airport_id IS NOT NULL")
    return aggregate_delay_rates(
        valid_counts, "origin_airport_id", condition.alias("weather")
    )
