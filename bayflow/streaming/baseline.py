"""Compare live readings with the baseline means in the hourly table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayflow.functions.measures import parse_facility_id, finite_or_null, is_active
from bayflow.operators.codec import decode_messages
from bayflow.schemas import AVAILABILITY, ID, MEAN, SLOT_COLUMNS
from bayflow.sources.archive import in_slots, collect_slots
from bayflow.sources.tables import SHORT_LOG_MAX_COMMITS, Layout, StoredTable
from bayflow.streaming.runner import IMMEDIATE_TRIGGER, Batch, Trigger, start_sink
from bayflow.workspace import cached

COMPARISON_LAYOUT = Layout(
    {
        "partition": "int",
        "offset": "bigint",
        "date": "timestamp",
        ID: "string",
        AVAILABILITY: "int",
        "matched": "boolean",
        "usual": "double",
        "deviation": "double",
    },
    folder="date",
    max_commits=SHORT_LOG_MAX_COMMITS,
)


def compare_to_baseline(readings: DataFrame, hourly_rows: DataFrame) -> DataFrame:
    """Join readings to the stored mean by facility, hour and day, adding ``matched``, ``usual`` and ``deviation``.

    The readings are the outer side of the join, so adaptive execution can split a skewed facility across tasks.
    """
    baseline = hourly_rows.select(
        *SLOT_COLUMNS,
        F.col(ID).alias("number"),
        F.struct(finite_or_null(MEAN).alias("usual")).alias("row")
    )
    joined = readings.withColumn("number", parse_facility_id()).join(
        baseline, [*SLOT_COLUMNS, "number"], "left"
    )
    deviation = F.col(AVAILABILITY) - F.col("row.usual")
    return joined.select(
        *readings.columns,
        F.col("row").isNotNull().alias("matched"),
        "row.usual",
        deviation.alias("deviation")
    )


def start_comparison(
    messages: DataFrame,
    hourly_rows: DataFrame,
    table: StoredTable,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Append each active reading exactly once, with its baseline. A batch reads only the baseline hours it covers."""

    def write_batch(readings: DataFrame, batch: Batch) -> None:
        with cached(readings):
            table.append(
                compare_to_baseline(
                    readings, hourly_rows.filter(in_slots(collect_slots(readings)))
                ),
                once=batch.tag,
            )

    active_readings = (
        decode_messages(messages)
        .filter(is_active())
        .select("partition", "offset", "date", ID, AVAILABILITY, *SLOT_COLUMNS)
    )
    return start_sink(active_readings, write_batch, "baseline", progress, trigger)
