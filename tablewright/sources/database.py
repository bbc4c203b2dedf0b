"""JDBC access to relational database tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

# Spark type names mapped to their ANSI SQL equivalents, where the two differ.
_ANSI_SQL_TYPES = {"timestamp_ntz": "TIMESTAMP", "double": "DOUBLE PRECISION"}


@dataclass(frozen=True)
class Database:
    """A JDBC ``url``, the database's unbounded text type, and connection properties."""

    url: str
    text_type: str = "TEXT"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def embedded(cls) -> Database:
        """Return a new in-memory Derby database. It is process-local, so unusable on a cluster."""
        return cls(
            f"jdbc:derby:memory:trial_{uuid.uuid4().hex};create=true", text_type="CLOB"
        )

    def table(self, name: str, schema_ddl: str, key: str) -> DatabaseTable:
        """Define a table from a Spark DDL schema, mapping Spark types to database types."""
        type_mapping = {**_ANSI_SQL_TYPES, "string": self.text_type}
        column_defs = {}
        for column in StructType.fromDDL(schema_ddl):
            spark_type = column.dataType.simpleString()
            column_defs[column.name] = type_mapping.get(
                spark_type, spark_type
            ) + " NOT NULL" * (not column.nullable)
        return DatabaseTable(self.url, name, column_defs, key, self.properties)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with an integer primary key.

    ``columns`` maps column names to database types. ``properties`` are connection properties, such
    as ``user`` and ``password``. ``connections`` limits concurrent connections per read or write.
    """

    url: str
    name: str
    columns: Mapping[str, str]
    key: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Run one SQL statement in the table's database."""
        java = spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def create_if_missing(self, spark: SparkSession) -> None:
        columns = ", ".join(
            f'"{name}" {sql_type}' for name, sql_type in self.columns.items()
        )
        try:
            # Not every database supports CREATE TABLE IF NOT EXISTS.
            self.execute(spark, f"SELECT 1 FROM {self.name} WHERE 1 = 0")
        except Py4JJavaError:
            self.execute(
                spark,
                f'CREATE TABLE {self.name} ({columns}, PRIMARY KEY ("{self.key}"))',
            )

    def read(self, spark: SparkSession, min_key: int | None = None) -> DataFrame:
        """Read all rows, or those with key >= ``min_key``, with one key range per connection.

        The first and last ranges are unbounded, so each action sees the table's current contents.
        """
        where_clause = "" if min_key is None else f'WHERE "{self.key}" >= {min_key:d}'
        bounds_query = f'SELECT min("{self.key}") AS low, max("{self.key}") AS high FROM {self.name}'
        low, high = (
            self._reader(spark).load(query=f"{bounds_query} {where_clause}").first()
        )
        reader = self._reader(spark)
        if low != high:
            bounds = {
                "partitionColumn": self.key,
                "lowerBound": low,
                "upperBound": high,
            }
            reader = reader.options(numPartitions=self.connections, **bounds)
        df = reader.load(dbtable=self.name)
        return df if min_key is None else df.where(col(self.key) >= min_key)

    def append_new(self, df: DataFrame, max_attempts: int = 3) -> None:
        """Create the table if needed, and insert the rows whose key is not already present.

        If an executor is lost just after committing its rows, the task retry fails with a primary
        key violation. The next attempt then recomputes which rows are still missing.
        """
        spark = df.sparkSession
        self.create_if_missing(spark)
        min_key = df.agg(F.min(self.key)).first()[0]
        if min_key is None:
            return
        for attempt in range(1, max_attempts + 1):
            new_df = df.join(
                self.read(spark, min_key).select(self.key), self.key, "left_anti"
            )
            # The shuffle is also a barrier: all reads of the table finish before any insert starts.
            new_df = new_df.select(*self.columns).repartition(
                self.connections, self.key
            )
            try:
                new_df.write.jdbc(self.url, self.name, "append", dict(self.properties))
                return
            except Py4JJavaError:
                if attempt == max_attempts:
                    raise
                logger.warning(
                    "Attempt %d to load %s failed; trying again.", attempt, self.name
                )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return spark.read.format("jdbc").options(**options, **self.properties)
