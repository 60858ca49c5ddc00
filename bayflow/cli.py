"""Command-line interface: ``python -m bayflow COMMAND``, or ``spark-submit bayflow/__main__.py COMMAND``.

Each command is a function below. Its parameters, except ``spark``, become CLI options as defined in ``_OPTIONS``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.catalog import discover_queries
from bayflow.plans.archive import housekeeping, merging
from bayflow.plans.feed import publishing
from bayflow.plans.hourly import averaging, profiles
from bayflow.plans.live import loading
from bayflow.plans.maps import layers, points
from bayflow.plans.maps.chain import run_pipeline
from bayflow.plans.models.next_hour import NextHourModel
from bayflow.plans.quality import curation
from bayflow.schemas import SNAPSHOT_SCHEMA
from bayflow.session import build_session
from bayflow.sources.archive import Archive, read_any_archive
from bayflow.sources.connector import ConnectorTable, TableUnavailable
from bayflow.sources.feed import EARLIEST, LATEST, Feed, FolderFeed, KafkaFeed, Start
from bayflow.sources.serving import HOURLY_LAYOUT, LIVE_LAYOUT
from bayflow.sources.tables import Layout, StoredTable, Table
from bayflow.streaming import (
    aggregates,
    alerts,
    baseline,
    lateness,
    producer,
    rapid_fill,
    sessions,
)
from bayflow.streaming.ingest import (
    ARCHIVE_INTERVAL_SECONDS,
    start_archiver,
    start_ingest,
    start_live,
)
from bayflow.streaming.monitor import LagMonitor
from bayflow.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    await_all,
    processing_time_trigger,
)

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
MAX_SHOW_ROWS = 100


def _start(text: str) -> Start:
    return text if text in (EARLIEST, LATEST) else datetime.fromisoformat(text)


def _table_factory(layout: Layout) -> Callable[[SparkSession, str], StoredTable]:
    return lambda spark, path: StoredTable.create(spark, path, layout)


# Streaming jobs that maintain their own tables: job name -> (start function, output table factory).
_TRACKERS = {
    "hourly": (aggregates.start_hourly_table, _table_factory(HOURLY_LAYOUT)),
    "current-state": (
        aggregates.start_current_state,
        _table_factory(aggregates.CURRENT_STATE_LAYOUT),
    ),
    "sliding": (
        aggregates.start_sliding_availability,
        _table_factory(aggregates.SLIDING_LAYOUT),
    ),
    "measurements": (
        aggregates.start_distinct_measurements,
        _table_factory(aggregates.MEASUREMENT_LAYOUT),
    ),
    "rapid-fill": (
        rapid_fill.start_warnings,
        _table_factory(rapid_fill.WARNING_LAYOUT),
    ),
    "lateness": (lateness.start_lateness, lateness.LatenessTables.create),
    "alerts": (alerts.start_alerts, alerts.AlertTables.create),
    "sessions": (sessions.start_sessions, sessions.SessionTables.create),
}

_OPTIONS = {
    "responses": {"help": "Parquet file or folder of landed API responses"},
    "feed": {
        "help": "folder of messages, or kafka://HOST:PORT/TOPIC; ?NAME=VALUE adds source options"
    },
    "messages": {"help": "Parquet file or folder of messages"},
    "archive": {"help": "folder of the archive"},
    "other": {"help": "Parquet file or folder of a second archive"},
    "live": {"help": "folder of the live table, or cassandra://HOST/KEYSPACE/TABLE"},
    "hourly": {
        "help": "folder of the hourly table, or cassandra://HOST/KEYSPACE/TABLE"
    },
    "table": {"help": "folder of a stored table"},
    "model": {"help": "folder of the next-hour model"},
    "data": {"help": "data set folder"},
    "out": {"help": "folder to write to"},
    "progress": {"help": "folder in which the stream saves its progress"},
    "monitor": {
        "help": "folder in which to log each batch's rows, duration and backlog"
    },
    "start": {
        "type": _start,
        "help": "where to begin without saved progress: earliest, latest or an ISO time",
    },
    "every": {"type": int, "metavar": "SECONDS", "help": "time between batches"},
    "drain": {"action": "store_true", "help": "stop once the input is used up"},
    "clock": {
        "choices": ["processing", "sending"],
        "help": "the time at which freshness is judged",
    },
    "preview": {"action": "store_true", "help": "show a few rows of what is written"},
    "name": {"help": "exact name of the facility"},
    "day": {"type": int, "help": "day of the month"},
    "hour": {"type": int, "help": "hour of day in UTC"},
    "days": {"type": int, "help": "days of raw readings to keep"},
    "job": {"choices": list(_TRACKERS), "help": "the table to keep current"},
    "query": {"help": "name of the query; see the command 'queries'"},
}


def _open_feed(spark: SparkSession, location: str) -> Feed:
    url = urlsplit(location)
    options = dict(parse_qsl(url.query))
    if url.scheme == "kafka":
        return KafkaFeed(spark, url.netloc, url.path.strip("/"), options)
    partitions = int(options.pop("partitions", 0))
    return FolderFeed(spark, location.partition("?")[0], options, partitions)


def _table(
    spark: SparkSession, location: str, layout: Layout, create: bool = True
) -> Table:
    url = urlsplit(location)
    if url.scheme == "cassandra":
        keyspace, name = url.path.strip("/").split("/")
        options = {
            "spark.cassandra.connection.host": url.netloc,
            "keyspace": keyspace,
            "table": name,
        }
        return ConnectorTable(
            spark, layout, CASSANDRA_FORMAT, options | dict(parse_qsl(url.query))
        ).required()
    return (
        StoredTable.create(spark, location, layout)
        if create
        else StoredTable.open(spark, location)
    )


def _read_hourly_table(spark: SparkSession, location: str) -> DataFrame:
    return _table(spark, location, HOURLY_LAYOUT, create=False).read()


def _build_trigger(every: int, drain: bool) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if drain else processing_time_trigger(every)


def _reference_time(name: str) -> Column:
    return F.col("timestamp") if name == "sending" else F.current_timestamp()


def _show_or_write(df: DataFrame, out: str | None) -> None:
    if out is None:
        df.show(MAX_SHOW_ROWS, truncate=False)
    else:
        df.write.parquet(out)


def publish(spark, responses, feed, out=None):
    """Publish landed API responses as one message per facility, and show or write the record count per response."""
    report = publishing.publish_responses(
        spark.read.schema(SNAPSHOT_SCHEMA).parquet(responses), _open_feed(spark, feed)
    )
    _show_or_write(report.per_response, out)


def produce(spark, responses, feed, progress, every=0, drain=False):
    """Continuously publish API responses as they land."""
    responses_df = producer.read_response_stream(spark, responses)
    await_all(
        producer.start_producer(
            responses_df,
            _open_feed(spark, feed),
            progress,
            _build_trigger(every, drain),
        )
    )


def republish(spark, archive, feed):
    """Republish archived readings to the feed."""
    publishing.republish_readings(
        Archive(spark, archive).read(), _open_feed(spark, feed)
    )


def create_tables(spark, live, hourly):
    """Create the live and hourly tables if they don't exist.

    Database tables are only checked: if one can't be opened, the command fails and prints the DDL to create it.
    """
    errors = []
    for location, layout in ((live, LIVE_LAYOUT), (hourly, HOURLY_LAYOUT)):
        try:
            _table(spark, location, layout)
        except TableUnavailable as error:
            errors.append(str(error))
    if errors:
        raise SystemExit("\n".join(errors))


def ingest(
    spark,
    feed,
    live,
    archive,
    progress,
    start=LATEST,
    every=0,
    drain=False,
    clock="processing",
    preview=False,
    monitor=None,
):
    """Stream the feed into the live table and the archive."""
    source = _open_feed(spark, feed)
    sinks = (_table(spark, live, LIVE_LAYOUT), Archive(spark, archive))
    settings = {
        "clock": _reference_time(clock),
        "start": start,
        "trigger": _build_trigger(every, drain),
        "preview": preview,
    }
    if monitor is not None:
        settings["middleware"] = LagMonitor(spark, monitor, source, progress)
    await_all(start_ingest(source, *sinks, progress, **settings))


def archive_only(
    spark,
    feed,
    archive,
    progress,
    start=LATEST,
    every=ARCHIVE_INTERVAL_SECONDS,
    drain=False,
    preview=False,
):
    """Stream the feed into the archive."""
    settings = {
        "start": start,
        "trigger": _build_trigger(every, drain),
        "preview": preview,
    }
    await_all(
        start_archiver(
            _open_feed(spark, feed), Archive(spark, archive), progress, **settings
        )
    )


def reprocess(
    spark, feed, live, progress, start, every=0, drain=False, clock="sending"
):
    """Build a new live table by replaying the feed from an earlier position."""
    settings = {
        "clock": _reference_time(clock),
        "start": start,
        "trigger": _build_trigger(every, drain),
    }
    await_all(
        start_live(
            _open_feed(spark, feed),
            _table(spark, live, LIVE_LAYOUT),
            progress,
            **settings,
        )
    )


def track(spark, job, feed, out, progress, start=EARLIEST, every=0, drain=False):
    """Continuously update a derived table from the feed."""
    start_job, open_output = _TRACKERS[job]
    messages_df = _open_feed(spark, feed).stream(start, progress)
    await_all(
        start_job(
            messages_df, open_output(spark, out), progress, _build_trigger(every, drain)
        )
    )


def compare(spark, feed, hourly, out, progress, start=EARLIEST, every=0, drain=False):
    """Enrich the stream of active readings with their stored hourly means."""
    messages_df = _open_feed(spark, feed).stream(start, progress)
    table = StoredTable.create(spark, out, baseline.COMPARISON_LAYOUT)
    await_all(
        baseline.start_comparison(
            messages_df,
            _read_hourly_table(spark, hourly),
            table,
            progress,
            _build_trigger(every, drain),
        )
    )


def train(spark, archive, model):
    """Train the next-hour model on the archive."""
    NextHourModel.train(Archive(spark, archive).read()).save(model)


def forecast(spark, feed, model, out, progress, start=EARLIEST, every=0, drain=False):
    """Forecast each facility's next-hour availability from the feed."""
    messages_df = _open_feed(spark, feed).stream(start, progress)
    table = StoredTable.create(spark, out, aggregates.FORECAST_LAYOUT)
    await_all(
        aggregates.start_forecasts(
            messages_df, model, table, progress, _build_trigger(every, drain)
        )
    )


def average(spark, archive, hourly, preview=False):
    """Compute hourly means over the full archive and write them to the hourly table."""
    averaging.run_hourly(
        Archive(spark, archive), _table(spark, hourly, HOURLY_LAYOUT), preview
    )


def refresh(spark, messages, archive, hourly):
    """Archive new messages and recompute the means for the affected hours only."""
    sinks = Archive(spark, archive).create(), _table(spark, hourly, HOURLY_LAYOUT)
    averaging.refresh_hourly(FolderFeed(spark, messages).read(), *sinks)


def backfill(spark, archive, live):
    """Backfill the live table's missing rows from the archive."""
    loading.backfill(
        Archive(spark, archive).read(), _table(spark, live, LIVE_LAYOUT, create=False)
    )


def day_profile(spark, hourly, name, day, out=None):
    """Show or write a facility's mean availability by hour."""
    _show_or_write(
        profiles.day_profile(_read_hourly_table(spark, hourly), name, day), out
    )


def map_points(spark, hourly, day, hour, out=None):
    """Show or write the map markers for a given day and hour."""
    _show_or_write(points.map_points(_read_hourly_table(spark, hourly), day, hour), out)


def map_layers(spark, hourly, out):
    """Export a GeoJSON layer for every day and hour, and print the output directory."""
    print(layers.export_layers(_read_hourly_table(spark, hourly), out))


def chain(spark, responses, out):
    """Run the pipeline from API responses to map markers, write the table OUT/points, and show its first rows."""
    run_pipeline(
        spark.read.schema(SNAPSHOT_SCHEMA).parquet(responses), out
    ).points.show(truncate=False)


def consolidate(spark, archive, other):
    """Fill gaps in the archive from a second archive."""
    merging.consolidate(Archive(spark, archive), read_any_archive(spark, other))


def curate(spark, archive, out):
    """Write one cleaned time series per physical facility to OUT/series, and the ID mapping to OUT/facilities."""
    curation.curate(Archive(spark, archive).read(), out)


def compact_archive(spark, archive):
    """Deduplicate the archive, partition it by date, and print the superseded directories."""
    for path in housekeeping.maintain_archive(
        Archive(spark, archive), raw_days=None
    ).superseded:
        print(path)


def retain(spark, archive, days=housekeeping.RAW_DAYS):
    """Retain the archive's recent readings, roll up older ones, and print the superseded directories."""
    for path in housekeeping.maintain_archive(
        Archive(spark, archive), days, distinct=False
    ).superseded:
        print(path)


def compact_table(spark, table):
    """Compact a table's change log, and print the superseded directories."""
    stored_table = StoredTable.open(spark, table)
    stored_table.compact()
    for path in stored_table.commits.superseded():
        print(path)


def read_table(spark, table, out=None):
    """Show a stored table, or write it as plain Parquet."""
    _show_or_write(StoredTable.open(spark, table).read(), out)


def run(spark, query, data, out=None):
    """Show or write the result of a named query over a dataset."""
    queries_by_name = discover_queries()
    if query not in queries_by_name:
        raise SystemExit(
            f"There is no query named {query!r}; the command 'queries' lists them."
        )
    _show_or_write(queries_by_name[query](spark, data), out)


def queries(query=None):
    """List the named queries, or describe one in full."""
    for name, function in discover_queries().items():
        description = inspect.getdoc(function)
        if query is None:
            print(f"{name}: {description.splitlines()[0]}")
        elif query == name:
            print(description)


_COMMANDS = (
    publish,
    produce,
    republish,
    create_tables,
    ingest,
    archive_only,
    reprocess,
    track,
    compare,
    train,
    forecast,
    average,
    refresh,
    backfill,
    day_profile,
    map_points,
    map_layers,
    chain,
    consolidate,
    curate,
    compact_archive,
    retain,
    compact_table,
    read_table,
    run,
    queries,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bayflow", description="Ingest, store and analyse car park availability."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{name}",
                    required=is_required,
                    default=parameter.default,
                    **_OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bayflow").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session(
            f"bayflow {command.__name__}"
        )
    command(**options)
