"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyfold.sources.folders import make_unique_name


def create_in_memory_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database, for local testing.

    The database runs in the driver JVM, so remote executors cannot reach it.
    """
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            "on a cluster, pass the address of a database that executors can reach"
        )
    # Derby would otherwise leave a log file in the current directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{make_unique_name('tallyfold')};create=true"


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table, accessed through at most ``connections`` concurrent connections.

    ``options`` such as ``user`` and ``password`` are passed through to Spark's JDBC source.
    """

    url: str = field(repr=False)
    name: str
    connections: int = 8
    batch_size: int = 1000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _settings(self) -> dict[str, str | int]:
        return {
            "url": self.url,
            "dbtable": self.name,
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
            **self.options,
        }

    def recreate_like(self, df: DataFrame) -> None:
        """Drop the table if it exists and create it empty, with the schema of ``df``."""
        df.limit(0).write.save(format="jdbc", mode="overwrite", **self._settings())

    def append(self, df: DataFrame) -> None:
        """Insert the rows by column name, in batches, with one transaction per task."""
        df.write.save(format="jdbc", mode="append", **self._settings())

    def bounds(self, spark: SparkSession, column: str) -> tuple[int | None, int | None]:
        """Return the minimum and maximum of a column, fetching only that column."""
        return tuple(
            self.read(spark).selectExpr(f"min({column})", f"max({column})").first()
        )

    def read(
        self, spark: SparkSession, split: tuple[str, int, int] | None = None
    ) -> DataFrame:
        """Read all rows, in parallel if ``split`` gives an integer column and approximate bounds."""
        jdbc_options = self._settings()
        if split is not None:
            jdbc_options.update(
                zip(("partitionColumn", "lowerBound", "upperBound"), split)
            )
        return spark.read.load(format="jdbc", **jdbc_options)
