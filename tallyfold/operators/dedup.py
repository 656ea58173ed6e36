"""Deduplicate rows by key and upsert new rows into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.columns import union_batches
from tallyfold.schemas import quoted
from tallyfold.sources.parquet import materialize

# Maximum number of 64-bit words in the duplicate-key Bloom filter, regardless of table size.
FILTER_WORDS = 2**20


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"


def keep_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values; nulls sort lowest.

    Partial aggregation shuffles only one row per key from each task, so hot keys cause no skew.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest_row = F.expr(
        f"max_by({_struct_sql(value_columns)}, {_struct_sql(order_by)}) AS _winner"
    )
    return df.groupBy(*key).agg(latest_row).select(*key, "_winner.*")


def repeated_keys(
    df: DataFrame, key: Sequence[str], order_by: str, name: str
) -> DataFrame:
    """Return the duplicate keys, each with its minimum ``order_by`` value as ``name``."""
    key_counts = df.groupBy(*key).agg(
        F.min(order_by).alias(name), F.count("*").alias("_rows")
    )
    return key_counts.filter("_rows > 1").drop("_rows")


def _split_by_duplicate_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique key and possible duplicates, shuffling only key hashes.

    The split uses a Bloom filter, so the possible duplicates can include false positives.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    word_index = F.pmod("_hash", F.lit(FILTER_WORDS))
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (40, 46, 52)
    )
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = hashed.join(
        F.broadcast(materialize(bloom_filter)), word_index == F.col("_word"), "left"
    )
    maybe_duplicate = F.expr(f"(_bits & ({bitmask})) <=> ({bitmask})")
    temp_columns = "_hash", "_word", "_bits"
    return probed.filter(~maybe_duplicate).drop(*temp_columns), probed.filter(
        maybe_duplicate
    ).drop(*temp_columns)


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    last_id: Column,
    stored_has_keys: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Upsert ``updates`` into ``target``; return the merged rows and rows with a null key column.

    For each key, the row with the greatest ``order_by`` values is kept, and ties go to the target
    row with the highest ``id``. ``order_by`` must be non-null in ``updates``. An existing key keeps
    its highest id and a new key gets one above ``last_id``. The result includes the ``order_by``
    columns and an ``action`` relative to the table before any merge: ``inserted``, ``updated`` or
    ``kept``. Further upserts into the result are therefore idempotent and order-independent.

    Only rows with possibly duplicate keys are compared; all others pass through without a sort or
    a shuffle. Set ``stored_has_keys`` if ``target`` has no null keys, as after an earlier upsert,
    so that only ``updates`` is scanned for rejected rows.
    """
    value_columns = [
        name for name in target.columns if name not in (*key, *order_by, "id", "action")
    ]
    if "action" not in target.columns:
        target = target.withColumn("action", F.lit("kept"))
    updates = updates.withColumn("action", F.lit("inserted"))
    combined = union_batches([target, updates])
    # Union with the empty target so rejected rows have the same schema in both cases.
    unvalidated = (
        union_batches([target.limit(0), updates]) if stored_has_keys else combined
    )
    has_key = F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))
    unique_rows, possible_duplicates = _split_by_duplicate_keys(
        combined.filter(has_key), key
    )

    deduplicated = possible_duplicates.groupBy(*key).agg(
        F.expr(
            f"max_by({_struct_sql([*value_columns, *order_by])}, {_struct_sql([*order_by, 'id'])}) AS _winner"
        ),
        F.expr("max(id) AS id"),
        F.expr("bool_or(action != 'inserted') AS _original"),
        F.expr("if(count(*) = 1, max(action), NULL) AS _unchanged"),
    )
    action = f"""CASE WHEN _unchanged IS NOT NULL THEN _unchanged
                      WHEN _winner.{quoted(order_by[0])} IS NULL THEN 'kept'
                      WHEN _original THEN 'updated' ELSE 'inserted' END AS action"""
    merged = unique_rows.unionByName(
        deduplicated.selectExpr("id", *map(quoted, key), "_winner.*", action)
    )
    row_id = F.coalesce("id", last_id + 1 + F.monotonically_increasing_id())
    return merged.withColumn("id", row_id), unvalidated.filter(~has_key).drop("action")
