"""Entity resolution for ids that refer to the same physical facility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.measures import parse_facility_id
from bayflow.operators.components import with_connected_component
from bayflow.schemas import ID, OBJECT_ID
from bayflow.workspace import checkpoint_dataframe


def resolve_identities(readings: DataFrame) -> DataFrame:
    """Group ids into connected components, linking those that share a source object id or parse to the same number.

    Each id is linked only to the minimum id with the same match key, so a key shared by many ids produces one edge
    per id rather than one per pair.
    """
    date_range_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    with_dates = readings.filter(F.col(ID) != "").withColumns(
        {"first_date": F.col("date"), "last_date": F.col("date")}
    )
    id_pairs = checkpoint_dataframe(
        with_dates.groupBy(ID, OBJECT_ID).agg(*date_range_aggs)
    )

    object_key = F.concat(F.lit("object "), F.nullif(OBJECT_ID, F.lit("")))
    number_key = F.concat(F.lit("number "), parse_facility_id().cast("string"))
    match_keys = id_pairs.select(
        F.col(ID).alias("a"), F.explode(F.array(object_key, number_key)).alias("clue")
    )
    edges = match_keys.join(
        match_keys.groupBy("clue").agg(F.min("a").alias("b")), "clue"
    )

    members = checkpoint_dataframe(
        with_connected_component(id_pairs.groupBy(ID).agg(*date_range_aggs), ID, edges)
    )
    groups = members.groupBy("component").agg(
        F.min(ID).alias("group_id"), F.count("*").alias("n_ids"), *date_range_aggs
    )
    return members.select(ID, "component").join(groups, "component").drop("component")
