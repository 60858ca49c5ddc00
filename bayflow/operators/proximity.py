"""Exact radius joins and nearest-neighbour searches.

Every search first counts the targets per grid cell. Dense cells, such as when many facilities report the same
placeholder position, are handled separately to avoid skew: ``find_nearest_neighbours`` visits only the subcells that
could hold a better match, and ``join_within_radius``, which must return every pair, salts them across many tasks.

Targets have a position and an identifying ``target`` column. They are read more than once, so they should be
materialised.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayflow.functions.geo import to_cartesian
from bayflow.operators import grid
from bayflow.operators.grid import (
    DENSE_CELL_THRESHOLD,
    POSITION,
    PRECISION_M,
    ROUNDING_MARGIN_M,
)
from bayflow.workspace import checkpoint_dataframe

# Each iteration of the dense-cell search divides the cell size by this factor.
_REFINEMENT_FACTOR = 4
_RANK_ORDER = ("distance_m", "target")


def join_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: int,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Join each origin to every ``target`` within ``radius_m`` and add their ``distance_m``."""
    origins = grid.with_point_and_reach(origins, radius_m)
    targets = grid.with_point_and_reach(targets, radius_m)
    return _find_candidates(
        origins, targets, (), radius_m, _find_dense_cells(targets, (), crowd)
    )


def find_nearest_neighbours(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: int,
    on: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Find the ``k`` nearest targets within ``radius_m`` of each distinct origin position, with equal ``on`` columns.

    Returns ``on``, the origin's position, ``target`` and ``distance_m``. Ties are broken by the smallest ``target``.
    """
    site_key = [*on, *POSITION]
    origins = grid.with_point_and_reach(origins.select(*site_key).distinct(), radius_m)
    targets = grid.with_point_and_reach(targets, radius_m)
    dense_cells = _find_dense_cells(targets, on, crowd)
    if dense_cells is None:
        return _top_n_per_group(
            _find_candidates(origins, targets, on, radius_m, None),
            site_key,
            _RANK_ORDER,
            k,
        )
    members = grid.with_grid_cell(targets, _search_cell_size())
    cell_key = [*on, "cube"]
    neighbours = _find_candidates(
        origins, members.join(dense_cells, cell_key, "left_anti"), on, radius_m, None
    )
    dense_members = checkpoint_dataframe(
        _top_n_per_group(
            members.join(dense_cells, cell_key, "left_semi"), site_key, ["target"], k
        )
    )
    probes = grid.explode_neighbour_cells(origins, _search_cell_size()).select(
        *site_key, "point", "cube"
    )
    return _search_dense_cells(neighbours, probes, dense_members, on, k, radius_m)


def area(radius_m: int) -> Column:
    """Return the cell that contains a row's position in the search grid for ``radius_m``."""
    return grid.grid_cell(to_cartesian(), 2 * (radius_m + ROUNDING_MARGIN_M))


def explode_search_areas(df: DataFrame, radius_m: int) -> DataFrame:
    """Explode each row into one row per ``area`` that may contain positions within ``radius_m`` (at most eight)."""
    exploded_df = grid.explode_neighbour_cells(
        grid.with_point_and_reach(df, radius_m), _search_cell_size()
    )
    return exploded_df.select(*df.columns, F.col("cube").alias("area"))


def _search_cell_size() -> Column:
    """Return a cell size of twice the ``reach``, so that a search overlaps at most two cells per axis."""
    return 2 * F.col("reach")


def _find_dense_cells(
    targets: DataFrame, on: Sequence[str], crowd: int
) -> DataFrame | None:
    """Return cells with more than ``crowd`` targets and their salt bucket count (``shares``), or None if none exist."""
    targets_by_cell = grid.with_grid_cell(targets, _search_cell_size()).groupBy(
        *on, "reach", "cube"
    )
    dense_cells = checkpoint_dataframe(
        targets_by_cell.agg(F.ceil(F.count("*") / crowd).alias("shares")).filter(
            F.col("shares") > 1
        )
    )
    return None if dense_cells.isEmpty() else dense_cells


def _find_candidates(
    origins: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    radius_m: int,
    dense_cells: DataFrame | None,
) -> DataFrame:
    """Join each origin to the in-range targets in its neighbouring cells, salting the dense cells."""
    join_key = [*on, "reach", "cube"]
    probes = grid.explode_neighbour_cells(origins, _search_cell_size())
    members = grid.with_grid_cell(targets, _search_cell_size())
    if dense_cells is not None:
        n_salts = F.coalesce("shares", F.lit(1))
        probes = probes.join(dense_cells, join_key, "left").withColumn(
            "share", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        members = members.join(dense_cells, join_key, "left").withColumn(
            "share", F.pmod(F.xxhash64("target"), n_salts)
        )
        join_key.append("share")
        # Set the partition count explicitly: the salt buckets have few input bytes, so AQE would coalesce them again.
        probes = probes.repartition(
            origins.sparkSession.sparkContext.defaultParallelism, *join_key
        )
    pairs = grid.join_within(probes, members, join_key, radius_m, "target")
    return pairs.select(*origins.drop("point", "reach").columns, "target", "distance_m")


def _top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the limit in every task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def _search_dense_cells(
    neighbours: DataFrame,
    probes: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    k: int,
    radius_m: int,
) -> DataFrame:
    """Refine each origin's ``neighbours`` with a branch-and-bound search of the dense cells.

    Each iteration evaluates only the ``k`` smallest target ids of a probed cell. The remaining targets are assigned
    to subcells, which an origin probes only if their minimum distance and target id could outrank its k-th neighbour.
    """
    site_key = [*on, *POSITION]
    cell_key = [*on, "cube"]
    cell_size = 2 * (radius_m + ROUNDING_MARGIN_M)
    while True:
        candidates = _top_n_per_group(members, cell_key, ["target"], k)
        pairs = grid.join_within(
            probes, candidates, cell_key, radius_m, "target"
        ).select(*neighbours.columns)
        neighbours = checkpoint_dataframe(
            _top_n_per_group(neighbours.union(pairs), site_key, _RANK_ORDER, k)
        )

        cell_size = (
            cell_size / _REFINEMENT_FACTOR if cell_size > PRECISION_M else cell_size
        )
        remaining = members.join(
            candidates, [*site_key, "target"], "left_anti"
        ).withColumn("parent", F.col("cube"))
        members = checkpoint_dataframe(
            grid.with_grid_cell(
                remaining.join(
                    probes.select(*cell_key).distinct(), cell_key, "left_semi"
                ),
                cell_size,
            )
        )
        boxes = members.groupBy(*cell_key, "parent").agg(
            F.min("target").alias("target"), *grid.bounding_box_aggregates()
        )
        kth_neighbour = neighbours.groupBy(*site_key).agg(
            F.when(F.count("*") == k, F.max(F.struct(*_RANK_ORDER))).alias("last")
        )
        probes = checkpoint_dataframe(
            probes.withColumnRenamed("cube", "parent")
            .join(kth_neighbour, site_key, "left")
            .join(boxes, [*on, "parent"])
            .withColumn(
                "distance_m",
                F.floor(grid.box_distance_bounds()[0] - PRECISION_M + 0.5).cast("int"),
            )
            .filter(
                (F.col("distance_m") <= radius_m)
                & F.coalesce(F.struct(*_RANK_ORDER) < F.col("last"), F.lit(True))
            )
            .select(*probes.columns)
        )
        if probes.isEmpty():
            return neighbours
