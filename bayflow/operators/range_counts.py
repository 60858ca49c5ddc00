"""Exact neighbour counts within a radius, without enumerating all pairs in dense cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.geo import chord_length_m, to_cartesian
from bayflow.operators import grid
from bayflow.operators.grid import DENSE_CELL_THRESHOLD, POSITION, PRECISION_M
from bayflow.operators.relational import union_by_name
from bayflow.workspace import checkpoint_dataframe

_PARTIAL_TOTAL_COLUMNS = ("other_patch", "weight")


def patch(radius_m: int) -> Column:
    """Return a position's cell in a grid fine enough that any two positions in a cell are within ``radius_m``."""
    return grid.grid_cell(to_cartesian(), radius_m / 2)


def sum_neighbour_weights(
    sites: DataFrame, radius_m: int, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Sum ``weight`` within ``radius_m`` of each site, including its own. Sites must have distinct positions.

    Returns partial sums: one row per position and ``other_patch``, the ``patch`` of the summed neighbours. A dense
    cell is added as a whole if it is entirely in range, skipped if it is entirely out of range, and subdivided if it
    crosses the search boundary. ``sites`` is read more than once, so it should be materialised.
    """
    cell_size, partial_dfs = 2.0 * radius_m, []
    sites = grid.with_point_and_reach(sites, radius_m)
    probes = grid.explode_neighbour_cells(sites, cell_size).select(
        *POSITION, "point", "cube"
    )
    members = grid.with_grid_cell(sites, cell_size).withColumn(
        "other_patch", patch(radius_m)
    )
    is_inside, is_outside = _box_range_predicates(radius_m)
    while cell_size > PRECISION_M:
        dense_boxes = checkpoint_dataframe(
            _bounding_boxes(members).filter(F.col("n_sites") > crowd)
        )
        if dense_boxes.isEmpty():
            break
        probe_box_pairs = probes.join(dense_boxes, "cube")
        sparse_members = members.join(dense_boxes, "cube", "left_anti")
        partial_dfs += [
            probe_box_pairs.filter(is_inside),
            grid.join_within(
                probes, sparse_members, ["cube"], radius_m, *_PARTIAL_TOTAL_COLUMNS
            ),
        ]
        cell_size /= 2
        probes, members = _subdivide_cells(
            probe_box_pairs.filter(~is_inside & ~is_outside).select(*probes.columns),
            members,
            cell_size,
        )
    partial_dfs.append(
        grid.join_within(probes, members, ["cube"], radius_m, *_PARTIAL_TOTAL_COLUMNS)
    )

    neighbour_weights = union_by_name(
        [df.select(*POSITION, *_PARTIAL_TOTAL_COLUMNS) for df in partial_dfs]
    )
    return neighbour_weights.groupBy(*POSITION, "other_patch").agg(
        F.sum("weight").alias("weight")
    )


def _subdivide_cells(
    probes: DataFrame, members: DataFrame, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    """Assign the members of probed cells to subcells, and replicate each probe to its cell's non-empty subcells."""
    probed_members = members.join(probes.select("cube").distinct(), "cube", "left_semi")
    members = checkpoint_dataframe(
        grid.with_grid_cell(
            probed_members.withColumn("parent", F.col("cube")), cell_size
        )
    )
    subcells = members.select("parent", "cube").distinct()
    return (
        checkpoint_dataframe(
            probes.withColumnRenamed("cube", "parent")
            .join(subcells, "parent")
            .drop("parent")
        ),
        members,
    )


def _bounding_boxes(members: DataFrame) -> DataFrame:
    return members.groupBy("cube").agg(
        F.count("*").alias("n_sites"),
        F.sum("weight").alias("weight"),
        F.min("other_patch").alias("other_patch"),
        F.max("other_patch").alias("last_patch"),
        *grid.bounding_box_aggregates(),
    )


def _box_range_predicates(radius_m: int) -> tuple[Column, Column]:
    """Return two predicates: a box is in one patch and fully in range of a point, and a box is fully out of range."""
    min_distance, max_distance = grid.box_distance_bounds()
    chord_limit = chord_length_m(radius_m + 0.5)
    in_one_patch = F.col("other_patch") == F.col("last_patch")
    return (
        in_one_patch & (max_distance < chord_limit - PRECISION_M),
        min_distance > chord_limit + PRECISION_M,
    )
