"""API response parsing. A response is valid if its body is a well-formed JSON object with a ``results`` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions import json_text
from bayflow.operators.relational import with_columns_evaluated_once


def _extract_results(body: Column) -> Column:
    """Extract the ``results`` elements of a valid body as raw JSON strings, exactly as the source sent them."""
    return F.when(
        json_text.is_object(body),
        json_text.extract_array_elements(
            json_text.extract_raw_values(body, ["results"])[0]
        ),
    )


def record_count(body: Column) -> Column:
    """Return the number of ``results`` elements, or null if the body is invalid."""
    return F.array_size(_extract_results(body))


def with_records(snapshots: DataFrame) -> DataFrame:
    """Replace ``body`` with ``records``: each element's raw, unvalidated JSON, or null if the body is invalid."""
    return with_columns_evaluated_once(
        snapshots, {"records": _extract_results(F.col("body"))}
    ).drop("body")


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per element, with its 0-based ``position`` and its UTF-8 JSON as ``value``."""
    exploded_df = responses.select(
        "*", F.posexplode("records").alias("position", "value")
    ).drop("records")
    return exploded_df.withColumn("value", F.col("value").cast("binary"))
