import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from tillroll.streaming import feed, jobs as stream_jobs

T0 = dt.datetime(2025, 10, 1, 12, 0)


def _d(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _deliveries(spark):
    rows = [
        (1, _d(0), "1001", 1, "A", "MUG", 2, _d(-30), 1.0, "7", "UK"),
        (1, _d(0), "1001", 2, "B", "CUP", 1, _d(-30), 2.0, "7", "UK"),
        (2, _d(15), "1001", 1, "A", "MUG", 2, _d(-30), 1.0, "7", "UK"),       # identical redelivery
        (3, _d(30), "1001", 2, "B", "CUP", 5, _d(-30), 2.0, "7", "UK"),       # correction
        (4, _d(45), "C1002", 1, "A", "MUG", -1, _d(-20), 1.0, "7", "UK"),
        (5, _d(60 * 24 * 20), "1003", 1, "A", "MUG", 1, _d(60 * 24 * 20 - 5), 1.0, "8", "UK"),
        (6, _d(60 * 24 * 20 + 15), "1004", 1, "A", "MUG", 1, _d(-60), 1.0, "9", "UK"),  # late by the 7-day bound
    ]
    return spark.createDataFrame(rows, feed.FEED_SCHEMA)


def test_current_lines_take_latest_delivery_and_count_versions(spark):
    cur = {(r.Invoice, r.line_no): r for r in feed.current_lines(_deliveries(spark)).collect()}
    assert cur[("1001", 1)].versions == 2 and cur[("1001", 1)].first_received_at == _d(0)
    assert cur[("1001", 2)].Quantity == 5


def test_upsert_restart_and_replay_give_the_same_table(spark):
    base = tempfile.mkdtemp(prefix="run-feed-")
    whole = feed.feed_upsert(spark, _deliveries(spark), os.path.join(base, "a"))
    stepwise_root = os.path.join(base, "b")
    feed.feed_upsert(spark, _deliveries(spark).where(F.col("batch_id") <= 2), stepwise_root, batches_per_step=1)
    feed.feed_upsert(spark, _deliveries(spark), stepwise_root, batches_per_step=1)
    again = feed.feed_upsert(spark, _deliveries(spark), stepwise_root, batches_per_step=1)
    key = ["Invoice", "line_no"]
    a = sorted(tuple(r) for r in whole.select(*feed.CURRENT_COLUMNS).orderBy(*key).collect())
    b = sorted(tuple(r) for r in again.select(*feed.CURRENT_COLUMNS).orderBy(*key).collect())
    assert a == b


def test_lateness_bound_uses_earlier_received_deliveries(spark):
    flagged = {r.Invoice: r.late for r in stream_jobs.flag_late(_deliveries(spark)).collect()}
    assert flagged["1004"] is True and flagged["1003"] is False and flagged["C1002"] is False
    daily = {r.date: r for r in stream_jobs.daily_revenue_with_lateness(_deliveries(spark)).collect()}
    day = _d(-30).date()
    assert daily[day].lines == 2 and daily[day].revenue == 2 * 1.0 + 5 * 2.0 and daily[day].late_lines == 1


def test_streaming_run_is_exactly_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(base, "feed")
    _deliveries(spark).where(F.col("batch_id") <= 3).write.parquet(os.path.join(src, "part1"))
    root = os.path.join(base, "out")
    outputs = {"totals": lambda current: stream_jobs.customer_totals(current)}
    stream_jobs.run_stream(spark, os.path.join(src, "*"), root, outputs)
    _deliveries(spark).where(F.col("batch_id") > 3).write.parquet(os.path.join(src, "part2"))
    state = stream_jobs.run_stream(spark, os.path.join(src, "*"), root, outputs)
    state = stream_jobs.run_stream(spark, os.path.join(src, "*"), root, outputs)
    got = {r.CustomerID: r for r in spark.read.parquet(state["tables"]["totals"]).collect()}
    want = {r.CustomerID: r for r in stream_jobs.customer_totals(feed.current_lines(_deliveries(spark))).collect()}
    assert got == want
    assert got["7"].orders == 1 and got["7"].returns == 1 and got["7"].revenue == 12.0


def test_lateness_report_separates_redeliveries_from_corrections(spark):
    report = {r.day: r for r in feed.feed_lateness_report(_deliveries(spark)).collect()}
    first_day = report[_d(0).date()]
    assert (first_day.deliveries, first_day.first_deliveries) == (5, 3)
    assert (first_day.redeliveries, first_day.corrections) == (1, 1)
    # First deliveries that day: delays 30, 30 and 65 minutes.
    assert first_day.max_delay == 65 and first_day.p50_delay == 30.0 and first_day.late_1d == 0
    later = report[_d(60 * 24 * 20).date()]
    assert later.first_deliveries == 2 and later.late_1d == 1


def test_lateness_is_the_same_for_one_and_several_batches_in_any_time_zone(spark):
    """Deliveries that share an arrival time across a batch boundary do not bound each other."""
    rows = [(1, _d(0), "1", 1, "A", "MUG", 1, _d(-30), 1.0, "7", "UK"),
            (2, _d(60), "2", 1, "A", "MUG", 1, _d(60 * 24 * 9), 1.0, "7", "UK"),
            (2, _d(60), "3", 1, "A", "MUG", 1, _d(-60), 1.0, "7", "UK"),
            (3, _d(90), "4", 1, "A", "MUG", 1, _d(60 * 24 * 2 - 3 * 60), 1.0, "7", "UK")]
    daily = {"daily": lambda current, late, days: stream_jobs.daily_revenue_from(current, late, days)}
    found = []
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        for cuts in ([rows], [rows[:2], rows[2:3], rows[3:]]):
            root = tempfile.mkdtemp(prefix="run-late-")
            job = stream_jobs.FeedStream(spark, root, daily, track_lateness=True)
            for epoch, part in enumerate(cuts):
                job.process(spark.createDataFrame(part, feed.FEED_SCHEMA), epoch)
            state = feed.CommitLog(spark, root).latest()
            found.append(sorted(map(tuple, spark.read.parquet(state["tables"]["daily"]).collect())))
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
    assert found[0] == found[1] and sum(r[3] for r in found[0]) == 1
