"""Serving table reports: column profiles, live-to-archive reconciliation and the availability board."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    HOUR,
    MINUTE,
    elapsed,
    period_number,
    shift_time,
    utc_day,
    is_within_duration,
)
from bayflow.functions.measures import is_fresh, sensor_time
from bayflow.operators.readings import latest_date
from bayflow.operators.series import periods_between
from bayflow.plans.live.loading import expected_live_readings
from bayflow.schemas import (
    AVAILABILITY,
    CAPACITY,
    FREE,
    ID,
    NAME,
    PERCENT,
    SENSOR_TIME_TEXT,
    STATUS,
)
from bayflow.sources.tables import StoredTable

# The trend baseline is the most recent row 30 to 60 minutes before the facility's latest row.
TREND_MIN_AGE = 30 * MINUTE
TREND_MAX_AGE = HOUR


def describe_table(table: StoredTable, table_name: str) -> DataFrame:
    """Return one row per column with its position, data type, key position, total row count and non-null count."""
    df, key = table.read(), table.layout.key
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.lit(key.index(column) + 1 if column in key else None)
            .cast("int")
            .alias("key_position"),
            F.count("*").alias("n_rows"),
            F.count(column).alias("n_filled"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def audit_against_archive(live_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the matched, mismatched, live-only and archive-only minutes per facility and day.

    The live table stores one reading per minute, so a minute matches if any archived reading equals the live one.
    """
    compare_cols = [ID, "date", STATUS, FREE, CAPACITY, AVAILABILITY]
    archived = expected_live_readings(readings, live_df).select(
        *compare_cols, F.lit(False).alias("is_live")
    )
    in_live = F.col("in_live")
    in_archive = F.col("in_archive")
    is_match = F.col("agrees")
    minute_flags = (
        archived.unionByName(
            live_df.select(*compare_cols, F.lit(True).alias("is_live"))
        )
        .groupBy(*compare_cols)
        .agg(
            F.bool_or("is_live").alias("in_live"),
            F.bool_or(~F.col("is_live")).alias("in_archive"),
        )
        .withColumn("agrees", in_live & in_archive)
        .groupBy(ID, "date")
        .agg(
            *[
                F.bool_or(flag).alias(flag)
                for flag in ("in_live", "in_archive", "agrees")
            ]
        )
    )
    return minute_flags.groupBy(ID, utc_day("date").alias("day")).agg(
        F.count_if(is_match).alias("n_matched"),
        F.count_if(in_live & in_archive & ~is_match).alias("n_differing"),
        F.count_if(~in_archive).alias("n_only_live"),
        F.count_if(~in_live).alias("n_only_archive"),
    )


def availability_board(live_df: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Return each facility's latest row with its age and freshness at ``as_of``, and the trend in free spaces.

    ``as_of`` defaults to the table's maximum date; pass ``current_timestamp()`` for a real-time display.
    """
    as_of = latest_date(live_df) if as_of is None else as_of
    last_dates = live_df.groupBy(ID).agg(F.max("date").alias("last_date"))
    # Include the hour in the join key to avoid skew from facilities with a long history.
    lookback_hours = periods_between(
        period_number(shift_time("last_date", -TREND_MAX_AGE), HOUR),
        period_number("last_date", HOUR),
    )
    recent = (
        live_df.withColumn("hour", period_number("date", HOUR))
        .join(last_dates.withColumn("hour", lookback_hours), [ID, "hour"])
        .filter(is_within_duration("date", "last_date", TREND_MAX_AGE))
    )
    meets_min_age = F.col("date") <= shift_time("last_date", -TREND_MIN_AGE)
    latest = recent.groupBy(ID).agg(
        F.max_by(F.struct("date", NAME, FREE, PERCENT, SENSOR_TIME_TEXT), "date").alias(
            "latest"
        ),
        F.max_by(FREE, F.when(meets_min_age, F.col("date"))).alias("earlier_free"),
    )
    return latest.select(ID, "latest.*", "earlier_free", as_of.alias("as_of")).select(
        ID,
        "date",
        NAME,
        FREE,
        PERCENT,
        elapsed("date", "as_of", MINUTE).alias("age_minutes"),
        is_fresh(sensor_time(), "as_of").alias("fresh_now"),
        (F.col(FREE).cast("bigint") - F.col("earlier_free")).alias("trend"),
    )
