"""Rankings and scorecards of airports and routes.

If given, ``weight`` names a column with the number of flights each row of ``flights`` represents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.flights.lookups import with_airports
from tallyfold.flights.selection import (
    ROUTE_KEY,
    filter_operated_flights,
    count_delays,
    with_delay_rate,
)
from tallyfold.functions.numbers import percent_of
from tallyfold.operators.aggregates import count_rows, pct_of_parent_mean
from tallyfold.operators.columns import union_with_label
from tallyfold.operators.distribution import summarize
from tallyfold.operators.ordering import (
    top_n_per_group,
    with_row_number,
    summary_row_number,
    top_k,
)

# A route needs more flights than this to qualify for the least and most delayed rankings.
COMPETING_ROUTE_FLIGHTS = 500

_CITY_COLUMNS = ("origin_city_name", "destination_city_name")
_ROUTE_COLUMNS = (*ROUTE_KEY, *_CITY_COLUMNS, "flights", "delayed", "delays")


def airport_traffic(
    flights: DataFrame, airport_list: DataFrame, weight: str | None = None
) -> DataFrame:
    """Rank all airports by flight count, separately as ``origin`` and as ``destination``."""
    routes = (
        flights.groupBy(*ROUTE_KEY)
        .agg(count_rows(weight))
        .toDF("origin", "destination", "count")
    )
    endpoints = routes.unpivot(
        "count", ["origin", "destination"], "role", "airport_id"
    ).dropna()
    airports = endpoints.groupBy("role", "airport_id").agg(
        F.sum("count").alias("flights")
    )
    name_columns = ("display_airport_name", "origin_city_name")
    position = summary_row_number([F.desc("flights"), "airport_id"], by=["role"])
    return with_airports(
        airports, airport_list, airport_id=dict(zip(name_columns, name_columns))
    ).select("role", "airport_id", *name_columns, "flights", position.alias("position"))


def _compute_route_delay_rates(flights: DataFrame, weight: str | None) -> DataFrame:
    valid_flights = flights.filter(
        "origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL"
    )
    return with_delay_rate(count_delays(valid_flights, *ROUTE_KEY, weight=weight))


def _with_cities(routes: DataFrame, airport_list: DataFrame) -> DataFrame:
    return with_airports(
        routes,
        airport_list,
        origin_airport_id={"origin_city_name": "origin_city_name"},
        dest_airport_id={"origin_city_name": "destination_city_name"},
    )


def route_traffic(
    flights: DataFrame, airport_list: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return every directed route with its cities and delay rate, ranked busiest first."""
    ranked = with_row_number(
        _compute_route_delay_rates(flights, weight),
        [F.desc("flights"), *ROUTE_KEY],
        "position",
    )
    return _with_cities(ranked, airport_list).select(
        *_ROUTE_COLUMNS, F.col("position").cast("int")
    )


def route_delay_extremes(
    flights: DataFrame,
    airport_list: DataFrame,
    k: int = 10,
    above: int = COMPETING_ROUTE_FLIGHTS,
    weight: str | None = None,
) -> DataFrame:
    """Return the ``k`` least and most delayed routes with more than ``above`` flights."""
    routes = _compute_route_delay_rates(flights, weight).filter(
        F.col("flights") > above
    )
    rankings = {
        "least": top_k(routes, [F.asc("delays"), *ROUTE_KEY], k),
        "most": top_k(routes, [F.desc("delays"), *ROUTE_KEY], k),
    }
    extremes = _with_cities(union_with_label("kind", rankings), airport_list)
    return extremes.select("kind", "position", *_ROUTE_COLUMNS)


def worst_delays_per_airport(flights: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` longest departure delays for each origin airport."""
    columns = ("id", "dest_airport_id", "tail_num", "dep_delay")
    valid_flights = flights.filter(
        "origin_airport_id IS NOT NULL AND dep_delay IS NOT NULL"
    )
    top_delays = top_n_per_group(
        valid_flights, ["origin_airport_id"], [F.desc("dep_delay"), "id"], n
    )
    return top_delays.select("origin_airport_id", "position", *columns)


def airport_month_scorecard(flight: DataFrame, airport_list: DataFrame) -> DataFrame:
    """Return monthly traffic, cancellations and delays per origin, compared with the network."""
    period_columns = ["year", "month"]
    key_columns = [*period_columns, "origin_airport_id"]
    flights = flight.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))
    traffic = flights.groupBy(key_columns).agg(
        F.count("*").alias("scheduled"),
        F.count_if(F.col("cancelled") == 1).alias("cancellations"),
        F.count_distinct("dest_airport_id").alias("destinations"),
    )
    delays = summarize(
        filter_operated_flights(flights), "dep_delay_new", [95], by=key_columns
    )
    scorecards = with_airports(
        traffic.join(delays, key_columns, "left"),
        airport_list,
        origin_airport_id={"display_airport_name": "airport_name"},
    )
    # After aggregation, each window partition has only one row per airport.
    month_window = Window.partitionBy(period_columns)
    return scorecards.select(
        *key_columns,
        "airport_name",
        "scheduled",
        "cancellations",
        "destinations",
        percent_of(F.col("scheduled"), F.sum("scheduled").over(month_window)).alias(
            "traffic_share"
        ),
        F.dense_rank()
        .over(month_window.orderBy(F.desc("scheduled")))
        .alias("traffic_rank"),
        F.col("mean").alias("mean_delay"),
        F.col("p95").alias("p95_delay"),
        pct_of_parent_mean("total", "n", period_columns).alias("delay_index"),
    )
