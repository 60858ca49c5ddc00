"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.workspace import checkpoint_dataframe


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` label that two values of ``node_col`` share if and only if ``edges`` connects them.

    ``edges`` has the columns ``a`` and ``b``. Each iteration relabels every node with its lowest-hashing neighbour,
    itself included. This shrinks any graph by a constant factor, so even a long path needs only a logarithmic number
    of iterations. Each iteration is checkpointed, so losing an executor recomputes at most one.
    """
    label_mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        label_mapping = checkpoint_dataframe(
            _find_min_neighbours(edges, seed=len(label_mappings))
        )
        label_mappings.append(label_mapping)
        edges = _deduplicate_edges(
            _renamed(_renamed(edges, "a", label_mapping), "b", label_mapping)
        )

    labelled = nodes.withColumn("component", F.col(node_col))
    if not label_mappings:
        return labelled
    # Compose the mappings in reverse, smallest first, so that each is joined once at its own size.
    final_mapping = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        final_mapping = _renamed(label_mapping, "new_name", final_mapping)
    return _renamed(labelled, "component", final_mapping)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint_dataframe(undirected.filter(F.col("a") != F.col("b")).distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("hash"), F.col(col).alias("name"))
        for col in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("name"),
        F.least(*endpoints).alias("lower_end"),
    )
    return candidates.groupBy("name").agg(F.min("lower_end")["name"].alias("new_name"))


def _renamed(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    lookup = label_mapping.select(
        F.col("name").alias(column), F.col("new_name").alias("_renamed")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_renamed", column))
        .drop("_renamed")
    )
