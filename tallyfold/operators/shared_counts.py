"""Row counts for multiple groupings, computed in a single shared scan."""

import threading
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.sources.parquet import materialize

LazyCounts = dict[str, Callable[[], DataFrame]]


def build_shared_counts(
    read_source: Callable[[], DataFrame], **groupings: Sequence[str]
) -> LazyCounts:
    """Map each named grouping to a function that returns its groups with their ``count``.

    The first call to any of them, from any thread, scans the result of ``read_source`` and
    materializes the counts for all groupings. Nothing is read until then. Null is treated as a
    regular key value.
    """
    columns = list(dict.fromkeys(chain(*groupings.values())))
    lock = threading.Lock()

    @cache
    def materialize_counts() -> DataFrame:
        grouped = read_source().groupingSets(list(groupings.values()), *columns)
        return materialize(
            grouped.agg(F.grouping_id().alias("_set"), F.count("*").alias("count"))
        )

    def get_counts(by: Sequence[str]) -> DataFrame:
        # The grouping id has a bit set for each column excluded from the grouping set.
        grouping_id = sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in by
        )
        with lock:
            return (
                materialize_counts()
                .filter(F.col("_set") == grouping_id)
                .select(*by, "count")
            )

    return {name: partial(get_counts, by) for name, by in groupings.items()}
