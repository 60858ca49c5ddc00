"""Generate DDL and partition statistics for the wide-column serving tables, without a database connection."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.sources.connector import TableDefinition
from bayflow.sources.files import HadoopFileSystem


def write_script(
    spark: SparkSession, definitions: Iterable[TableDefinition], path: str
) -> None:
    """Write an idempotent CQL script that creates any missing tables."""
    HadoopFileSystem(spark).write_text(
        path, "".join(f"{definition.statement}\n" for definition in definitions)
    )


def describe_partitions(
    df: DataFrame, definition: TableDefinition, table_name: str
) -> DataFrame:
    """Return one row with the table definition and the partition statistics it would have if loaded with ``df``."""
    partition_sizes = df.groupBy(*definition.partition_key).count()
    return partition_sizes.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(definition.columns)).alias("column_list"),
        F.lit(",".join(definition.partition_key)).alias("partition_key"),
        F.lit(definition.clustering_key).alias("clustering_key"),
        F.lit(definition.statement).alias("statement"),
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_partitions"),
        F.max("count").alias("largest_partition"),
    ).fillna(0)
