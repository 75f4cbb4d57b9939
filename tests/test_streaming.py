"""Tests for streaming jobs: micro-batch boundaries, crashes, late data and state eviction."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from spendmap import schemas
from spendmap.operators.geolocation import build_geo_id_locator
from spendmap.session import create_local_df
from spendmap.sources.ledger import TransactionalStore
from spendmap.streaming.arrivals import BurstAlerts, LineDeduplicator
from spendmap.streaming.event_time import CategoryWindows, StreamingSessionizer
from spendmap.streaming.feeds import FeedReplay, read_timestamped_stream
from spendmap.streaming.geolocation import StreamingGeolocator
from spendmap.streaming.rankings import LiveTopCategories, LiveTopProducts
from tests.support import NOON, to_multiset, line

HOUR, DAY = 3600, 86_400


def at(seconds):
    return NOON + timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that runs a job on a new batch of ``(arrival seconds after noon, line)``."""
    inbox, sent_rows = str(tmp_path / "inbox"), []

    def run_batch(job, *events):
        rows = [
            (len(sent_rows) + i, at(seconds), text)
            for i, (seconds, text) in enumerate(events)
        ]
        sent_rows.extend(rows)
        create_local_df(spark, rows, schemas.FEED).coalesce(1).write.parquet(
            inbox, mode="append"
        )
        job.run(read_timestamped_stream(spark, inbox))
        return job.result()

    return run_batch


def count_state_rows(job, query_name):
    return job.spark.read.format("statestore").load(job.checkpoint(query_name)).count()


def test_rejects_existing_output_that_does_not_match_checkpoint(
    spark, tmp_path, deliver
):
    stale_store = TransactionalStore(spark, str(tmp_path / "job/report"))
    for batch_id in (0, 1):
        stale_store.commit(batch_id)
    with pytest.raises(
        StreamingQueryException, match="does not belong to the saved progress"
    ):
        deliver(LiveTopCategories(spark, str(tmp_path / "job")), (0, line()))


def test_replay_emits_ordered_bounded_batches(spark, sample, tmp_path):
    replay = FeedReplay(sample.purchase_lines, str(tmp_path), batches=5)
    batches = []
    replay.release()

    def collect_batch(batch_df, _):
        batches.append(sorted(batch_df.select("received_at", "line_no").collect()))

    writer = (
        replay.stream()
        .writeStream.foreachBatch(collect_batch)
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    assert len(batches) == 5
    source_rows = sample.purchase_lines.select("received_at", "line_no").collect()
    assert sum(batches, []) == sorted(source_rows)


def test_product_reentering_top_k_keeps_its_count(spark, tmp_path, deliver):
    job = LiveTopProducts(spark, str(tmp_path / "job"), k=1)
    for product, batch_size, expected_count in (
        ("pen", 2, 2),
        ("ink", 3, 3),
        ("pen", 2, 4),
    ):
        report_df = deliver(job, *[(0, line(product=product))] * batch_size)
        assert report_df.collect() == [("office", product, expected_count, 1)]


def test_new_network_release_applies_only_to_later_lines(spark, tmp_path, deliver):
    release_rows = [(date(2017, 10, 1), "1.0.0.0/24", 1, None, None, 0, 0)]

    def read_releases():
        return create_local_df(spark, release_rows, schemas.NETWORK_RELEASES)

    job = StreamingGeolocator(spark, read_releases, str(tmp_path / "job"))
    deliver(job, (-2 * DAY, line()), (0, line()))
    release_rows.append((date(2017, 10, 2), "1.0.0.0/24", 2, None, None, 0, 0))
    geolocated_df = deliver(job, (1, line())).drop("client_ip")
    assert sorted(geolocated_df.collect()) == [
        (0, None, 0),
        (1, date(2017, 10, 1), 1),
        (2, date(2017, 10, 2), 2),
    ]


def test_windows_accept_events_at_lateness_limit_then_evict_state(
    spark, tmp_path, deliver
):
    job = CategoryWindows(spark, str(tmp_path / "job"))
    deliver(
        job, (0, line()), (DAY, line(after=DAY + HOUR)), (DAY, line(after=400 * DAY))
    )
    totals_df = deliver(job, (DAY, line()), (DAY, line(after=-1)), (DAY, "junk"))
    assert (NOON, "office", 2, 2.0) in totals_df.collect()
    assert sorted(row.line_no for row in job.set_aside().collect()) == [2, 4, 5]

    for _ in range(2):
        totals_df = deliver(job, (9 * DAY, line(after=9 * DAY)))
    assert (totals_df.count(), count_state_rows(job, "windows")) == (12, 4)


def test_late_event_merges_sessions_and_expired_state_is_evicted(
    spark, tmp_path, deliver
):
    job = StreamingSessionizer(spark, str(tmp_path / "job"))
    assert deliver(job, (0, line()), (HOUR, line(after=HOUR))).count() == 2
    merged_session = ("1.0.0.5", at(0), at(HOUR), 3)
    assert deliver(job, (DAY + HOUR // 2, line(after=HOUR // 2))).collect() == [
        merged_session
    ]

    for _ in range(2):
        sessions_df = deliver(job, (9 * DAY, line(after=9 * DAY)))
    assert to_multiset(sessions_df) == to_multiset(
        [merged_session, ("1.0.0.5", at(9 * DAY), at(9 * DAY), 2)]
    )
    assert count_state_rows(job, "sessions") == 1


def test_sessions_are_published_while_stream_is_running(spark, sample, tmp_path):
    job = StreamingSessionizer(spark, str(tmp_path / "job"))
    replay = FeedReplay(sample.purchase_lines, str(tmp_path / "replay"), batches=2)
    replay.release()
    (query,) = job.start(replay.stream(), "1 second")
    try:
        query.processAllAvailable()
        assert job.result().count() > 1000
    finally:
        query.stop()


def test_dropped_duplicate_extends_deduplication_window(spark, tmp_path, deliver):
    job = LineDeduplicator(spark, str(tmp_path / "job"))
    deliver(job, (0, "a"), (0, "a"), (0, "A"), (600, "a"))
    deduplicated_df = deliver(
        job, (600, "a"), (1200, "a"), (1800.001, "a"), (9000, "b")
    )
    assert sorted(row.line_no for row in deduplicated_df.collect()) == [0, 2, 6, 7]
    assert [row.line for row in job.remembered().collect()] == ["b"]


def test_burst_raises_one_alert_and_keeps_state_bounded(spark, tmp_path, deliver):
    job = BurstAlerts(spark, str(tmp_path / "job"))
    deliver(
        job, (0, line(client="idle")), *[(1000 + i / 100, line()) for i in range(3000)]
    )
    assert {row.client_ip for row in job.remembered().collect()} == {"1.0.0.5"}
    assert job.remembered().count() <= 20

    alerts_df = deliver(
        job, (1031, line()), *[(2000 + 15 * i, line()) for i in range(6)]
    )
    assert sorted(alerts_df.drop("client_ip").collect()) == [
        (5, at(1000.04), at(1000)),
        (3006, at(2060), at(2000)),
    ]


def test_corrected_release_with_same_date_is_reloaded(spark, tmp_path, deliver):
    geo_ids = [1]

    def read_releases():
        row = (date(2017, 10, 1), "1.0.0.0/24", geo_ids[-1], None, None, 0, 0)
        return create_local_df(spark, [row], schemas.NETWORK_RELEASES)

    job = StreamingGeolocator(spark, read_releases, str(tmp_path / "job"))
    deliver(job, (0, line()))
    geo_ids.append(2)
    assert sorted(row.geo_id for row in deliver(job, (1, line())).collect()) == geo_ids
