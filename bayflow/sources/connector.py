"""Serving tables in a wide-column database, accessed through its Spark connector."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.sources.tables import Layout, WriteCounts, keyed_rows

_CQL_TYPES = {"string": "text"}
_WRITE_TIME_COLUMN = "write_time"


class TableUnavailable(RuntimeError):
    """Raised when a database table is missing or unreachable."""


@dataclass(frozen=True)
class TableDefinition:
    """The CQL definition of a layout. The last key column is the clustering key; the rest form the partition key."""

    layout: Layout
    keyspace: str
    name: str

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"\w+", name, re.ASCII) for name in (self.keyspace, self.name)
        ):
            raise ValueError(
                f"{self.keyspace}.{self.name} must consist of letters, digits and underscores"
            )

    @property
    def columns(self) -> list[str]:
        return [
            f"{name} {_CQL_TYPES.get(sql_type, sql_type)}"
            for name, sql_type in self.layout.columns.items()
        ]

    @property
    def partition_key(self) -> tuple[str, ...]:
        return self.layout.key[:-1]

    @property
    def clustering_key(self) -> str:
        return self.layout.key[-1]

    @property
    def statement(self) -> str:
        """The CQL ``CREATE TABLE IF NOT EXISTS`` statement. The keyspace must already exist."""
        primary_key = (
            f"PRIMARY KEY (({', '.join(self.partition_key)}), {self.clustering_key})"
        )
        return f'CREATE TABLE IF NOT EXISTS "{self.keyspace}"."{self.name}" ({", ".join([*self.columns, primary_key])});'


@dataclass(frozen=True)
class ConnectorTable:
    """A table whose connector turns an append into an upsert by primary key, as Cassandra's does.

    Within a write, duplicate keys are resolved using all precedence columns. Across writes, the database compares write
    times, so the first precedence column, a timestamp, is used as the write time. This prevents an older message from
    overwriting a newer one.
    """

    spark: SparkSession
    layout: Layout
    format: str
    options: Mapping[str, str]

    def required(self) -> "ConnectorTable":
        """Return this table if it can be opened, or raise ``TableUnavailable`` with the DDL to create it."""
        try:
            self.read()
        except (PySparkException, Py4JJavaError) as exc:
            definition = TableDefinition(
                self.layout, self.options["keyspace"], self.options["table"]
            )
            raise TableUnavailable(
                f"Can't open {definition.keyspace}.{definition.name}. Put the connector {self.format} on the class path "
                f"and, if the table is missing, run:\n{definition.statement}"
            ) from exc
        return self

    def read(self) -> DataFrame:
        df = self.spark.read.format(self.format).options(**self.options).load()
        return self.layout.conform(df).select(*self.layout.columns)

    def upsert(self, df: DataFrame, once: str = "") -> WriteCounts:
        """Upsert one row per key. ``once`` is ignored because the write is already idempotent."""
        deduplicated_df, get_counts = keyed_rows(df, self.layout)
        columns = list(self.layout.columns)
        options = dict(self.options)
        if self.layout.precedence:
            columns.append(
                F.coalesce(F.unix_micros(self.layout.precedence[0]), F.lit(0)).alias(
                    _WRITE_TIME_COLUMN
                )
            )
            options["writetime"] = _WRITE_TIME_COLUMN
        deduplicated_df.select(*columns).write.format(self.format).options(
            **options
        ).mode("append").save()
        return get_counts()
