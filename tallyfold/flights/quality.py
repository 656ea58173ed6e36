"""Data quality checks for the loaded flight tables: duplicates, conflicts and invalid values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.flights.selection import ROUTE_KEY, with_date
from tallyfold.operators.checks import check_join_fanout
from tallyfold.operators.columns import nan_to_null, union_with_label
from tallyfold.operators.dedup import repeated_keys
from tallyfold.operators.joins import lookup, with_match_flag
from tallyfold.operators.ordering import with_row_number
from tallyfold.schemas import FLIGHT_KEY
from tallyfold.sources.folders import join_path
from tallyfold.sources.parquet import materialize, store

# Maps each rule name to a SQL predicate that is true when a flight violates the rule.
VALIDATION_RULES = {
    "bad_date": "date IS NULL",
    "bad_weekday": "date IS NOT NULL AND day_of_week IS DISTINCT FROM weekday(date) + 1",
    "bad_cancelled": "cancelled IS NULL OR cancelled NOT IN (0, 1)",
    "bad_delay": "cancelled = 0 AND (dep_delay_new IS NULL OR dep_delay_new < 0)",
    "bad_distance": "distance IS NULL OR distance <= 0",
    "unknown_origin": "NOT origin_listed",
    "unknown_dest": "NOT dest_listed",
    "unknown_aircraft": "cancelled = 0 AND NOT tail_listed",
}


def measure_join_fanout(
    flight: DataFrame, aircraft: DataFrame, airport_list: DataFrame
) -> DataFrame:
    """Count flights that a join to the raw aircraft or airport table would drop or duplicate."""
    checks = {"aircraft": check_join_fanout(flight, aircraft, "tail_num")}
    for role, join_key in zip(("origin", "destination"), ROUTE_KEY):
        airports = airport_list.select(F.col("origin_airport_id").alias(join_key))
        checks[role] = check_join_fanout(flight, airports, join_key)
    return union_with_label("lookup", checks).withColumnRenamed("facts", "flights")


def flight_duplicates(flight: DataFrame) -> DataFrame:
    """Number each flight's duplicates and flag those ``identical`` to its first loaded row."""
    value_columns = [name for name in flight.columns if name not in (*FLIGHT_KEY, "id")]
    # Materialize so Spark knows how few keys are duplicated before choosing to shuffle full rows.
    duplicate_keys = materialize(repeated_keys(flight, FLIGHT_KEY, "id", "first_id"))
    matched = nan_to_null(lookup(flight, duplicate_keys, FLIGHT_KEY, "inner"))
    records = materialize(
        matched.select("id", "first_id", F.struct(value_columns).alias("content"))
    )
    originals = records.filter("id = first_id").selectExpr(
        "first_id", "content AS first_content"
    )
    duplicates = lookup(records.filter("id != first_id"), originals, ["first_id"])
    duplicates = duplicates.selectExpr(
        "id", "first_id", "content <=> first_content AS identical"
    )
    return with_row_number(duplicates, ["id"], "number", by=["first_id"]).selectExpr(
        "id", "first_id", "int(number + 1) AS copy_number", "identical"
    )


def aircraft_conflicts(aircraft: DataFrame) -> DataFrame:
    """Return manufacture years that differ from the first one registered for each tail number."""
    years = aircraft.groupBy("tail_num", "manufacture_year").agg(
        F.min("id").alias("first_id")
    )
    duplicate_keys = repeated_keys(years, ["tail_num"], "first_id", "original_id")
    conflicts = lookup(years, duplicate_keys, ["tail_num"], "inner")
    return conflicts.filter("first_id != original_id").drop("original_id")


def with_rule_violations(
    flight: DataFrame, airport_list: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Add ``broken_rules``, the names of the :data:`VALIDATION_RULES` that each flight violates."""
    airport_ids = airport_list.select("origin_airport_id")
    tail_numbers = aircraft.select("tail_num")
    flights = with_date(nan_to_null(flight))
    flights = with_match_flag(
        flights, "origin_airport_id", airport_ids, "origin_listed"
    )
    flights = with_match_flag(flights, "dest_airport_id", airport_ids, "dest_listed")
    flights = with_match_flag(flights, "tail_num", tail_numbers, "tail_listed")
    rule_exprs = (
        f"if({predicate}, array('{rule}'), array())"
        for rule, predicate in VALIDATION_RULES.items()
    )
    return flights.selectExpr(
        *flight.columns, f"concat({', '.join(rule_exprs)}) AS broken_rules"
    )


def validate_flights(
    flight: DataFrame, airport_list: DataFrame, aircraft: DataFrame, output_dir: str
) -> DataFrame:
    """Write all flights with their rule violations in one pass, and return one row per violation.

    Valid flights go to the ``validated/quarantined=0`` partition and invalid ones to
    ``quarantined=1``.
    """
    validated = with_rule_violations(flight, airport_list, aircraft)
    validated = validated.withColumn(
        "quarantined", F.expr("int(size(broken_rules) > 0)")
    )
    stored = store(
        validated, join_path(output_dir, "validated"), partition_by=["quarantined"]
    )
    return stored.filter("quarantined = 1").selectExpr(
        "id", "explode(broken_rules) AS rule"
    )
