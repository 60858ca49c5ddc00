"""End-to-end pipeline from API responses to map points."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.functions.clock import slot_columns
from bayflow.operators.relational import observe_metrics
from bayflow.plans.feed.publishing import (
    PublishReport,
    publish_responses,
    filter_unpublished,
)
from bayflow.plans.hourly.averaging import HourlyReport, upsert_averages
from bayflow.plans.maps.points import build_labelled_points
from bayflow.sources.archive import Archive, in_slots, collect_slots
from bayflow.sources.feed import EARLIEST, FolderFeed
from bayflow.sources.serving import open_hourly_table
from bayflow.sources.tables import save_result
from bayflow.streaming.ingest import start_archiver
from bayflow.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineResult:
    """Per-stage reports and the map points for every day and hour."""

    published: PublishReport
    averaged: HourlyReport
    n_points: int
    points: DataFrame


def run_pipeline(snapshots: DataFrame, base_dir: str) -> PipelineResult:
    """Publish the responses, stream them into the archive, compute hourly means and build labelled map points.

    The feed, archive, hourly table, ``points`` table and streaming checkpoint are stored under ``base_dir``. Reruns on
    the same directory are incremental: they ingest only new responses and recompute only the affected hours.
    """
    spark = snapshots.sparkSession
    feed = FolderFeed(spark, f"{base_dir}/feed")
    archive = Archive(spark, f"{base_dir}/archive")
    hourly = open_hourly_table(spark, f"{base_dir}/hourly")

    publish_report = publish_responses(filter_unpublished(snapshots, feed), feed)
    await_all(
        start_archiver(
            feed,
            archive,
            f"{base_dir}/progress",
            start=EARLIEST,
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    pending = feed.publications(after=hourly.commits.last_tag())
    hourly_report = HourlyReport(0, 0, 0, 0, 0)
    if pending:
        affected_slots = collect_slots(
            feed.read(publications=pending).withColumns(slot_columns("timestamp"))
        )
        hourly_report = upsert_averages(
            archive.read().filter(in_slots(affected_slots)), hourly, once=pending[-1]
        )
    means, get_hourly_metrics = observe_metrics(hourly.read(), n_means=F.count("*"))
    labelled, get_point_metrics = observe_metrics(
        build_labelled_points(means), n_points=F.count("*")
    )
    points = save_result(labelled, f"{base_dir}/points")
    n_points = get_point_metrics()["n_points"]
    log.info(
        "Made %d map points; %d hourly rows have no position",
        n_points,
        get_hourly_metrics()["n_means"] - n_points,
    )
    return PipelineResult(publish_report, hourly_report, n_points, points)
