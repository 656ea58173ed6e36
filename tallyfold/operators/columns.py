"""Row-wise operators that reshape or cast columns.

Wide projections are written as SQL strings, which need only one JVM call per column.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.schemas import ColumnTypes, quoted


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark counts NaN and sorts it above every number."""
    columns = ((quoted(name), dtype) for name, dtype in df.dtypes)
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in columns
        )
    )


def _try_cast_sql(expr: str, dtype: str) -> str:
    """Build SQL that casts a string expression to ``dtype``, returning null on failure."""
    if dtype == "double":
        return f"nanvl(try_cast({expr} AS double), NULL)"
    if dtype in ("bigint", "int"):
        without_zero_fraction = (
            f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {expr}))"
        )
        expr = f"if(contains({expr}, '.'), {without_zero_fraction}, {expr})"
    return f"try_cast({expr} AS {dtype})"


def cast_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select and cast string columns to match ``schema``, lowercasing input names to match them.

    Missing columns and invalid values become null. ``1998.0`` is accepted as an integer.
    """
    source_columns = {name.lower(): quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"{_try_cast_sql(source_columns.get(name, 'string(NULL)'), dtype)} AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def with_surrogate_id(df: DataFrame) -> DataFrame:
    """Prepend a unique, positive ``id`` column. Ids have gaps and are stable only once written."""
    return df.select((F.monotonically_increasing_id() + 1).alias("id"), "*")


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten nested structs into top-level columns, so ``salary.low`` becomes ``salary_low``."""

    def iter_leaf_exprs(schema: StructType, parent_path: tuple[str, ...]):
        for field in schema:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_exprs(field.dataType, path)
            else:
                yield f"{'.'.join(map(quoted, path))} AS {quoted(sep.join(path))}"

    return df.selectExpr(*iter_leaf_exprs(df.schema, ()))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each one's key in ``dfs``."""
    return union_batches(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
