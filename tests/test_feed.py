"""Tests for feed publishing and message validation."""

import pytest
from pyspark.sql import functions as F

from bayflow.plans.feed.publishing import (
    HEADERS,
    publish_responses,
    republish_readings,
    filter_unpublished,
)
from bayflow.plans.feed.validation import validate_messages
from bayflow.schemas import CAPACITY, ID, MESSAGE_SCHEMA, SNAPSHOT_SCHEMA
from bayflow.sources.dataset import archive_readings
from bayflow.sources.feed import (
    LATEST,
    FolderFeed,
    KafkaFeed,
    from_kafka_records,
    parse_kafka_offset_ranges,
    to_kafka_records,
)
from bayflow.sources.files import HadoopFileSystem
from bayflow.streaming.producer import read_response_stream, start_producer
from bayflow.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all
from tests.builders import (
    utc_time,
    make_df,
    message,
    make_record,
    make_snapshot,
    corrupt_parquet_files,
    naive_time,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def feed(spark, tmp_path):
    return FolderFeed(spark, str(tmp_path / "feed")).create()


def test_producer_reports_skipped_and_published_counts(spark, feed):
    responses = [
        make_snapshot(1, [make_record(), make_record()]),
        make_snapshot(2, []),
        make_snapshot(3, '{"error": 1}'),
        make_snapshot(4, None),
    ]
    report = publish_responses(make_df(spark, responses * 2, SNAPSHOT_SCHEMA), feed)
    assert (report.n_responses, report.n_unusable, report.n_messages) == (4, 2, 2)
    assert collect_sorted_rows(report.per_response) == [
        (1, 2),
        (2, 0),
        (3, None),
        (4, None),
    ]


def test_offsets_are_contiguous_across_publications(spark, feed):
    for tasks in (3, 2, 4):
        feed.publish(
            make_df(spark, [message(0, utc_time(n)) for n in range(20)], MESSAGE_SCHEMA)
            .select("timestamp", "value")
            .repartition(tasks)
        )
    offset_ranges = collect_sorted_rows(feed.offset_ranges())
    assert collect_sorted_rows(feed.read().select("partition", "offset")) == [
        (partition, offset)
        for partition, _, end in offset_ranges
        for offset in range(end)
    ]
    assert feed.read().count() == 60


def test_publish_preserves_partitions_without_reading_existing_messages(
    spark, tmp_path
):
    def publish(feed, snapshot_ids, tasks):
        responses_df = make_df(
            spark,
            [
                make_snapshot(snapshot_id, [make_record()] * 4)
                for snapshot_id in snapshot_ids
            ],
            SNAPSHOT_SCHEMA,
        ).repartition(tasks)
        return publish_responses(
            filter_unpublished(responses_df, feed), feed
        ).n_messages

    assert publish(FolderFeed(spark, str(tmp_path), partitions=3), [1, 2], tasks=1) == 8
    corrupt_parquet_files(next(tmp_path.glob("publication-*")))
    feed = FolderFeed(spark, str(tmp_path))
    assert publish(feed, range(2, 9), tasks=7) == 24
    offset_ranges = collect_sorted_rows(feed.offset_ranges())
    assert [partition for partition, *_ in offset_ranges] == [0, 1, 2] and sum(
        end for *_, end in offset_ranges
    ) == 32


@pytest.mark.parametrize("partitions", [None, 3])
def test_new_feed_derives_partition_count_from_history_unless_configured(
    spark, many_readings, tmp_path, partitions
):
    feed = FolderFeed(spark, str(tmp_path / "feed"), partitions=partitions)
    republish_readings(archive_readings(spark, many_readings), feed)
    offset_ranges = collect_sorted_rows(feed.offset_ranges())
    messages = collect_sorted_rows(
        feed.read().select("partition", "timestamp", "offset")
    )
    assert len(offset_ranges) == (
        partitions or max(40, spark.sparkContext.defaultParallelism)
    )
    assert len(messages) == 40_000
    assert [offset for *_, offset in messages] == [
        offset for *_, end in offset_ranges for offset in range(end)
    ]


def test_large_publication_balances_partitions_and_colocates_similar_payloads(
    spark, tmp_path
):
    feed = FolderFeed(spark, str(tmp_path), partitions=4)
    payload = (F.col("id") % 400).cast("string").cast("binary")
    feed.publish(
        spark.range(102_400, numPartitions=1).select(
            F.lit(utc_time()).alias("timestamp"), payload.alias("value")
        )
    )
    assert collect_sorted_rows(feed.offset_ranges()) == [
        (partition, 0, 25_600) for partition in range(4)
    ]
    assert feed.read().select("partition", "value").distinct().count() < 500


def test_streaming_producer_deduplicates_responses(spark, feed, tmp_path):
    landing_path = str(tmp_path / "landing")
    for snapshot_ids in ([1, 2], [2, 3, 3]):
        make_df(
            spark,
            [
                make_snapshot(snapshot_id, [make_record(), None])
                for snapshot_id in snapshot_ids
            ],
            SNAPSHOT_SCHEMA,
        ).write.mode("append").parquet(landing_path)
        await_all(
            start_producer(
                read_response_stream(spark, landing_path),
                feed,
                str(tmp_path / "progress"),
                AVAILABLE_NOW_TRIGGER,
            )
        )
    published_df = feed.read(*HEADERS).select("snapshot_id", "position")
    assert collect_sorted_rows(published_df) == [
        (snapshot_id, position) for snapshot_id in (1, 2, 3) for position in (0, 1)
    ]


@pytest.mark.parametrize(
    "crash_at, n_left", [("/feed/publication-", 2), ("/_commits/", 1)]
)
def test_publish_retry_after_crash_does_not_duplicate_messages(
    spark, feed, monkeypatch, crash_at, n_left
):
    responses_df = make_df(
        spark,
        [make_snapshot(snapshot_id, [make_record()]) for snapshot_id in (1, 2)],
        SNAPSHOT_SCHEMA,
    )
    original_move = HadoopFileSystem.move
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            HadoopFileSystem,
            "move",
            lambda fs, src, dst: (
                1 / 0 if crash_at in dst else original_move(fs, src, dst)
            ),
        )
        publish_responses(responses_df.filter("snapshot_id = 1"), feed)

    assert (
        publish_responses(filter_unpublished(responses_df, feed), feed).n_messages
        == n_left
    )
    assert collect_sorted_rows(feed.read(*HEADERS).select("snapshot_id")) == [
        (1,),
        (2,),
    ]


def test_stream_requires_valid_start_position_and_progress_folder(feed):
    with pytest.raises(ValueError, match="starts at"):
        feed.stream("yesterday")
    with pytest.raises(ValueError, match="progress folder"):
        feed.stream(LATEST)


def test_kafka_options_set_topic_and_start_position_and_records_have_no_key(spark):
    kafka_feed = KafkaFeed(
        spark, "broker.invalid:9092", "readings", {"minPartitions": "64"}
    )
    base_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "readings",
        "minPartitions": "64",
    }
    assert kafka_feed.source_options(LATEST) == {
        **base_options,
        "startingOffsets": "latest",
    }
    assert kafka_feed.source_options(utc_time())["startingTimestamp"] == "1743069600000"

    records_df = to_kafka_records(
        make_df(spark, [{"value": b"{}", "position": 3}], "value binary, position int")
    )
    assert records_df.toArrow().to_pylist() == [
        {"value": b"{}", "headers": [{"key": "position", "value": b"3"}]}
    ]


def test_kafka_round_trip_preserves_message_timestamp(spark):
    sent_df = to_kafka_records(
        make_df(spark, [message(0, utc_time(0, 1.5))], MESSAGE_SCHEMA).select(
            "timestamp", "value"
        )
    )
    received_df = sent_df.withColumns(
        {"partition": F.lit(0), "offset": F.lit(0), "timestamp": F.lit(utc_time(999))}
    )
    external_producer_df = received_df.withColumn("headers", F.lit(None))
    assert collect_sorted_rows(
        from_kafka_records(received_df.union(external_producer_df)).select("timestamp")
    ) == [
        (naive_time(0, 1.5),),
        (naive_time(999),),
    ]


def test_kafka_offset_ranges_are_parsed_from_stream_progress(spark):
    progress_reports = [
        ('{"readings":{"0":5,"1":2}}', '{"readings":{"0":9,"1":2}}'),
        ('{"logOffset":3}', '{"other":{"0":99}}'),
    ]
    assert collect_sorted_rows(
        parse_kafka_offset_ranges(spark, "readings", progress_reports)
    ) == [(0, 5, 9), (1, 2, 2)]
    assert KafkaFeed(spark, "broker.invalid:9092", "readings").offset_ranges().isEmpty()


def test_validation_quarantines_invalid_messages_with_raw_payloads(spark, tmp_path):
    # The second payload is a synthetic malformed value.
    messages = [
        message(0),
        message(1, value=b"\xff{"),
        message(2, **{ID: "P-8", CAPACITY: 0}),
    ]
    result = validate_messages(
        make_df(spark, messages, MESSAGE_SCHEMA),
        str(tmp_path / "good"),
        str(tmp_path / "bad"),
    )
    assert collect_sorted_rows(result.accepted.select("offset", ID)) == [(0, "007")]
    expected = [
        (1, b"\xff{", "malformed"),
        (2, messages[2]["value"], "bad_id,bad_capacity"),
    ]
    assert (
        collect_sorted_rows(result.quarantined.select("offset", "value", "reasons"))
        == expected
    )
    assert {reason: count for reason, count in result.per_reason.items() if count} == {
        "malformed": 1,
        "bad_id": 1,
        "bad_capacity": 1,
    }
