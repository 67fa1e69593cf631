"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SETTING_PREFIX = "spark.channelhouse.jdbc."


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: the URL, extra options such as the user, and a connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build from the ``spark.channelhouse.jdbc.*`` settings; return None if no URL is set."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            return None
        max_connections = int(options.pop("numPartitions", cls.max_connections))
        return cls(options.pop("url"), options, max_connections)

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``split_by`` if given."""
        reader = spark.read.format("jdbc").options(**self._options(table))
        if split_by is None:
            return reader.load()
        lower_bound, upper_bound = self._range(spark, table, split_by)
        if lower_bound is None:
            return reader.load()
        return reader.load(
            partitionColumn=split_by, lowerBound=lower_bound, upperBound=upper_bound
        )

    def replace(self, table: str, df: DataFrame, max_attempts: int = 3) -> None:
        """Overwrite a table with ``df``.

        Each task commits independently, so retrying a task that failed just after its commit
        inserts duplicates. The row count is therefore verified and the write retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(max_attempts):
            df.write.format("jdbc").options(**self._options(table)).save(
                mode="overwrite"
            )
            if self._aggregate(df.sparkSession, table, "COUNT(*) AS n") == (
                expected_count,
            ):
                return
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows that were written"
        )

    def _range(self, spark: SparkSession, table: str, column: str) -> tuple:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted_col = dialect.quoteIdentifier(column)
        return self._aggregate(
            spark, table, f"MIN({quoted_col}) AS lo, MAX({quoted_col}) AS hi"
        )

    def _aggregate(self, spark: SparkSession, table: str, agg_exprs: str) -> tuple:
        """Push integer aggregates down to the database to avoid transferring the table."""
        agg_df = self.read(spark, f"(SELECT {agg_exprs} FROM {table}) summary")
        return tuple(
            agg_df.select([F.col(name).cast("long") for name in agg_df.columns]).first()
        )

    def _options(self, table: str) -> dict[str, str]:
        defaults = {"fetchsize": "10000", "batchsize": "10000"}
        overrides = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.max_connections),
        }
        return {**defaults, **self.options, **overrides}
