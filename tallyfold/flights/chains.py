"""Delay propagation across an aircraft's consecutive legs within a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.flights.selection import ROUTE_KEY, get_aircraft_legs, is_late
from tallyfold.operators.ordering import top_n_per_group
from tallyfold.operators.partitioning import is_in_skewed_partition

_AIRCRAFT_DAY_KEY = ("tail_num", "date")
_LEG_KEY = (*_AIRCRAFT_DAY_KEY, "crs_dep_time")


def _deduplicate_legs(legs: DataFrame) -> DataFrame:
    return top_n_per_group(legs, _LEG_KEY, [F.desc("id")], 1).drop("position")


def delay_chains(flights: DataFrame) -> DataFrame:
    """Find runs of two or more delayed legs in a day, each departing where the previous arrived.

    A single shuffle by aircraft and day serves both deduplication (keeping each leg's latest
    record) and the window functions. Rows in skewed partitions are deduplicated before that
    shuffle, which limits each aircraft and day to one row per scheduled departure time, no matter
    how many rows share the tail number.
    """
    raw_legs = get_aircraft_legs(flights).select(
        *_LEG_KEY, "id", *ROUTE_KEY, "dep_delay_new"
    )
    is_skewed = is_in_skewed_partition(raw_legs, _AIRCRAFT_DAY_KEY)
    balanced_legs = raw_legs.filter(~is_skewed).unionByName(
        _deduplicate_legs(raw_legs.filter(is_skewed))
    )
    legs = _deduplicate_legs(balanced_legs.repartition(*_AIRCRAFT_DAY_KEY))

    day_window = Window.partitionBy(*_AIRCRAFT_DAY_KEY).orderBy("crs_dep_time")
    # A null id breaks the chain, as does a null delay.
    is_delayed = is_late() & F.col("id").isNotNull()
    prev_delayed_dest = F.lag(F.when(is_delayed, F.col("dest_airport_id"))).over(
        day_window
    )
    continues_chain = F.coalesce(
        prev_delayed_dest == F.col("origin_airport_id"), F.lit(False)
    )
    delayed_legs = legs.withColumn("continues", continues_chain).filter(is_delayed)
    chained_legs = delayed_legs.withColumn(
        "chain", F.count_if(~F.col("continues")).over(day_window)
    )

    chains = chained_legs.groupBy("tail_num", "date", "chain").agg(
        F.min_by("id", "crs_dep_time").alias("first_id"),
        F.min_by("origin_airport_id", "crs_dep_time").alias("origin_airport_id"),
        F.max_by("dest_airport_id", "crs_dep_time").alias("dest_airport_id"),
        F.count("*").cast("int").alias("legs"),
        F.sum("dep_delay_new").alias("total_delay"),
    )
    return chains.filter("legs >= 2").select(
        "first_id", "tail_num", "date", *ROUTE_KEY, "legs", "total_delay"
    )
