"""Publish reports to a relational database over JDBC.

Spark retries a JDBC write task after executor loss, even if the task already committed its rows.
Tasks therefore write only to a staging table that can be recreated, and its row count is verified.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendmap.session import (
    create_empty_df,
    materialize,
    is_local_mode,
    disable_derby_log,
)
from spendmap.sources import delimited
from spendmap.sources.files import unique_name

URL_SETTING = "spark.spendmap.jdbc.url"
USER_SETTING = "spark.spendmap.jdbc.user"
PASSWORD_VARIABLE = "SPENDMAP_JDBC_PASSWORD"

DEFAULT_WRITERS = 8
WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, url: str, user: str | None = None) -> Database:
        """Return the database at ``url``, reading its password, if any, from the environment."""
        credentials = {"user": user, "password": os.environ.get(PASSWORD_VARIABLE)}
        return cls(
            spark, url, {key: value for key, value in credentials.items() if value}
        )

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database set in the Spark config, falling back to the embedded one."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls.at(spark, url, spark.conf.get(USER_SETTING, None))
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "spendmap") -> Database:
        """Return an in-memory Derby database for local testing, visible only to its own process."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors cannot reach an embedded database. Set {URL_SETTING} to a shared one."
            )
        disable_derby_log(spark)
        # Disable predicate pushdown: Derby stores strings as CLOBs, which it cannot compare.
        return cls(
            spark,
            f"jdbc:derby:memory:{name};create=true",
            {"pushDownPredicate": "false"},
        )

    def create_table(self, table: str, schema: str | StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        self._write(create_empty_df(self.spark, schema), table, "ignore", writers=1)

    def replace(
        self, df: DataFrame, table: str, writers: int = DEFAULT_WRITERS
    ) -> None:
        """Idempotently overwrite a table with ``df``.

        Rows are staged, then swapped in with a single transaction, so a slow or failed report or
        insert leaves the old rows in place. The table is recreated if its schema differs.
        """
        with self._staged(df, writers) as staging:
            self.create_table(table, df.schema)
            if self.read(table).dtypes != self.read(staging).dtypes:
                self._write(
                    create_empty_df(self.spark, df.schema),
                    table,
                    "overwrite",
                    writers=1,
                )
            self._execute(
                f"DELETE FROM {table}", f"INSERT INTO {table} SELECT * FROM {staging}"
            )

    def append(self, df: DataFrame, table: str, writers: int = DEFAULT_WRITERS) -> None:
        """Append ``df`` to an existing table, preserving its definition and current rows.

        Rows are written to a staging table and then copied to the target in one statement, so
        they are inserted atomically and exactly once.
        """
        table_columns = {name.lower(): name for name in self.read(table).columns}
        missing_columns = [
            name for name in df.columns if name.lower() not in table_columns
        ]
        if missing_columns:
            raise ValueError(
                f"Table {table} has no column {', '.join(missing_columns)}."
            )
        insert_columns = [table_columns[name.lower()] for name in df.columns]
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column_sql = ", ".join(dialect.quoteIdentifier(name) for name in insert_columns)
        with self._staged(df.toDF(*insert_columns), writers) as staging:
            self._execute(
                f"INSERT INTO {table} ({column_sql}) SELECT {column_sql} FROM {staging}"
            )

    def export_folder(
        self,
        report_dir: str,
        schema: str | StructType,
        table: str,
        overwrite: bool = False,
    ) -> None:
        """Load a delimited report directory into a table using one writer and one transaction."""
        report_df = delimited.read_folder(self.spark, report_dir, schema)
        publish = self.replace if overwrite else self.append
        publish(report_df, table, writers=1)

    def read(self, table: str) -> DataFrame:
        """Read a published report table."""
        return self.spark.read.jdbc(self.url, table, properties=dict(self.properties))

    @contextmanager
    def _staged(self, df: DataFrame, writers: int) -> Iterator[str]:
        """Stage ``df``, verify its row count and yield the table name. Always drop it on exit."""
        df = materialize(df)
        staging = f"spendmap_{unique_name()}"
        row_count = df.count()
        try:
            for _ in range(WRITE_ATTEMPTS):
                self._write(df, staging, "overwrite", writers)
                if self.read(staging).count() == row_count:
                    yield staging
                    return
            raise RuntimeError(
                f"Table {staging} does not hold the {row_count} rows written to it."
            )
        finally:
            # The staging table may not exist if the write failed early.
            with suppress(Py4JJavaError):
                self._execute(f"DROP TABLE {staging}")

    def _execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self) -> JavaObject:
        properties = self.spark._jvm.java.util.Properties()
        properties.update(self.properties)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )

    def _write(self, df: DataFrame, table: str, mode: str, writers: int) -> None:
        writer = df.write.option("numPartitions", writers)
        writer.jdbc(self.url, table, mode, dict(self.properties))
