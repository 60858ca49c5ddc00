"""A 3D grid index over Earth-centred coordinates that turns a radius search into an equi-join.

Rows must have a valid ``latitude`` and ``longitude``. Each row is compared only with rows in the few cubic cells that
its search radius overlaps. Distances are rounded to the metre before they are compared with a radius.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.geo import AXES, distance_m, to_cartesian

POSITION = ("latitude", "longitude")

# A cell with more positions than this is dense: searches avoid comparing all of them with every nearby position.
DENSE_CELL_THRESHOLD = 256

# Two distances that round to the same metre differ by less than this.
ROUNDING_MARGIN_M = 1.001

# Floating-point error in Earth-centred coordinates is far below this.
PRECISION_M = 1e-5

_CELL_TYPE = "struct<x: bigint, y: bigint, z: bigint>"


def with_point_and_reach(df: DataFrame, radius_m: int) -> DataFrame:
    """Add each row's Cartesian ``point`` and its ``reach``, which is ``radius_m`` plus the rounding margin."""
    return df.withColumns(
        {"point": to_cartesian(), "reach": F.lit(radius_m + ROUNDING_MARGIN_M)}
    )


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the cell that contains ``point`` in a grid with edge length ``cell_size``."""
    return F.struct(*[F.floor(point[axis] / cell_size) for axis in AXES]).cast(
        _CELL_TYPE
    )


def with_grid_cell(df: DataFrame, cell_size: Column | float) -> DataFrame:
    """Add ``cube``, the grid cell that contains each row's ``point``."""
    return df.withColumn("cube", grid_cell(F.col("point"), cell_size))


def explode_neighbour_cells(df: DataFrame, cell_size: Column | float) -> DataFrame:
    """Explode each row into one row per grid cell (``cube``) within ``reach`` of its ``point`` along every axis."""
    for axis in AXES:
        centre = F.col("point")[axis]
        reach = F.col("reach")
        cell_indices = F.sequence(
            F.floor((centre - reach) / cell_size), F.floor((centre + reach) / cell_size)
        )
        df = df.withColumn(axis, F.explode(cell_indices))
    return df.withColumn("cube", F.struct(*AXES).cast(_CELL_TYPE)).drop(*AXES)


def bounding_box_aggregates() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of the bounding box of a group's points."""
    return [
        F.struct(*[agg_func(f"point.{axis}").alias(axis) for axis in AXES]).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]


def box_distance_bounds() -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance from ``point`` to a bounding box."""
    point = F.col("point")
    low = F.col("low")
    high = F.col("high")
    offsets = [(low[axis] - point[axis], point[axis] - high[axis]) for axis in AXES]
    min_distance = F.sqrt(
        sum(F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in offsets)
    )
    return min_distance, F.sqrt(
        sum(F.least(below, above) ** 2 for below, above in offsets)
    )


def join_within(
    probes: DataFrame, members: DataFrame, key: list[str], radius_m: int, *carried: str
) -> DataFrame:
    """Join ``probes`` to ``members`` on ``key`` and keep the pairs within ``radius_m``.

    The result has the probe's columns, the member's ``carried`` columns and ``distance_m``.
    """
    member_position_cols = [f"far_{name}" for name in POSITION]
    candidates = members.select(*key, *carried, *POSITION).withColumnsRenamed(
        dict(zip(POSITION, member_position_cols))
    )
    pairs = probes.join(candidates, key).withColumn(
        "distance_m", distance_m(*POSITION, *member_position_cols)
    )
    return pairs.filter(F.col("distance_m") <= radius_m).drop(*member_position_cols)
