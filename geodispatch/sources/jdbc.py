"""Bulk reads and writes of relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Databases can only compare bounded-length text, so string keys are stored in full but matched on this hash column.
_KEY_DIGEST_COLUMN = "key_sha256"
_MAX_ATTEMPTS = 3


def is_jdbc_url(location: str) -> bool:
    """Return whether a location is a JDBC URL rather than a path."""
    return location.startswith("jdbc:")


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. ``options`` are passed to Spark's JDBC data source, for example ``user`` and ``password``."""

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def read(self, spark: SparkSession, split_by: str | None = None) -> DataFrame:
        """Read the table, in parallel if ``split_by`` names an integer column to partition on."""
        options = {
            "url": self.url,
            "dbtable": self.name,
            "fetchsize": "10000",
            **self.options,
        }
        unpartitioned = spark.read.load(format="jdbc", **options).drop(
            _KEY_DIGEST_COLUMN
        )
        if split_by is None:
            return unpartitioned
        bounds_query = f'(SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {self.name}) AS span'
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", **options | {"dbtable": bounds_query}
        ).first()
        if lower_bound is None:
            return unpartitioned
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return spark.read.load(
            format="jdbc",
            numPartitions=self.connections,
            **options,
            **partition_options,
        ).drop(_KEY_DIGEST_COLUMN)

    def replace(self, df: DataFrame, key: str) -> None:
        """Replace the table's contents with ``df`` in a single transaction."""
        self._swap_in(*_with_key_digest(df, key), f"DELETE FROM {self.name}")

    def upsert(self, df: DataFrame, key: str) -> None:
        """Upsert ``df`` by ``key`` in a single transaction."""
        df, key = _with_key_digest(df, key)
        match_condition = f'"{key}" IN (SELECT "{key}" FROM {self.name}_incoming)'
        self._swap_in(df, key, f"DELETE FROM {self.name} WHERE {match_condition}")

    def _swap_in(self, df: DataFrame, key: str, delete_sql: str) -> None:
        """Write ``df`` to a staging table, then run ``delete_sql`` and insert the staged rows in one transaction.

        Columns are matched by name. The target table is created if it does not exist.
        """
        options = {"url": self.url, "numPartitions": self.connections, **self.options}
        if key == _KEY_DIGEST_COLUMN:
            options.setdefault("createTableColumnTypes", f"{key} VARCHAR(64)")
        df.limit(0).write.save(
            format="jdbc", mode="append", dbtable=self.name, **options
        )
        duplicate_count_query = f'(SELECT COUNT("{key}") - COUNT(DISTINCT "{key}") AS n FROM {self.name}_incoming) AS surplus'
        # A task lost just after its commit is rerun and writes duplicates, so retry the load if any are found.
        for _ in range(_MAX_ATTEMPTS):
            df.write.save(
                format="jdbc",
                mode="overwrite",
                dbtable=f"{self.name}_incoming",
                **options,
            )
            if not df.sparkSession.read.load(
                format="jdbc", dbtable=duplicate_count_query, **options
            ).first()[0]:
                break
        else:
            raise ValueError(f"The rows for {self.name} repeat a key.")
        columns = ", ".join(f'"{name}"' for name in df.columns)
        insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {self.name}_incoming"
        self._transact(df.sparkSession, delete_sql, insert_sql)

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _with_key_digest(df: DataFrame, key: str) -> tuple[DataFrame, str]:
    if dict(df.dtypes)[key] != "string":
        return df, key
    return (
        df.selectExpr("*", f"sha2({key}, 256) AS {_KEY_DIGEST_COLUMN}"),
        _KEY_DIGEST_COLUMN,
    )
