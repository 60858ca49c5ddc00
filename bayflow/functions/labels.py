"""Formatting of mean availability for map marker labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_LIMIT = 2.0**63

# Marker label template: facility name, hour of day and number of spaces.
MARKER_FORMAT = "%s - Places disponibles en moyenne à %dh:%d"


def round_spaces(mean: Column | str) -> Column:
    """Round to the nearest integer (half to even). Returns null for null, NaN and values outside the bigint range."""
    rounded = F.rint(mean)
    return F.when(
        (rounded >= -_BIGINT_LIMIT) & (rounded < _BIGINT_LIMIT),
        rounded.try_cast("bigint"),
    )


def marker_label(name: Column, hour: Column, spaces: Column) -> Column:
    """Format a facility's marker label. Returns null if ``name`` or ``spaces`` is null."""
    return F.when(
        name.isNotNull() & spaces.isNotNull(),
        F.format_string(MARKER_FORMAT, name, hour, spaces),
    )
