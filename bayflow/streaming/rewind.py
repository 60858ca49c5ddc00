"""Start each partition at its first message at or after a given timestamp, even if it hasn't been produced yet."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.operators.relational import broadcast_if_small
from bayflow.sources.tables import Layout, StoredTable
from bayflow.streaming.runner import Batch, BatchWriter
from bayflow.workspace import cached

log = logging.getLogger(__name__)

_START_OFFSETS_LAYOUT = Layout({"partition": "int", "start_offset": "bigint"})


def make_start_time_writer(
    write: BatchWriter, start_time: datetime, checkpoint_root: str
) -> BatchWriter:
    """Wrap ``write`` to persist each partition's start offset once it is found, then filter by offset alone."""

    def write_from_start_offsets(messages: DataFrame, batch: Batch) -> None:
        offsets_table = StoredTable.create(
            messages.sparkSession,
            f"{checkpoint_root}/{batch.output}_starts",
            _START_OFFSETS_LAYOUT,
        )
        with cached(messages):
            candidates_df = messages.join(
                offsets_table.read(), "partition", "left_anti"
            ).filter(F.col("timestamp") >= start_time)
            new_offsets_df = candidates_df.groupBy("partition").agg(
                F.min("offset").alias("start_offset")
            )
            if new_offsets := dict(sorted(new_offsets_df.collect())):
                offsets_table.append(new_offsets_df)
                log.info(
                    "%s: partitions reached the start time at the offsets %s",
                    batch.output,
                    new_offsets,
                )
            joined_df = messages.join(
                broadcast_if_small(offsets_table.read()), "partition"
            )
            write(
                joined_df.filter(F.col("offset") >= F.col("start_offset")).drop(
                    "start_offset"
                ),
                batch,
            )

    return write_from_start_offsets
