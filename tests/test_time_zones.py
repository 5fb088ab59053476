"""Results do not depend on the session time zone: times are UTC wall-clock
values throughout, including the event-time conversions of the streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.functions.common import instant_to_ntz, ntz_literal, ntz_to_instant
from stockroom.operators import dashboard, procurement
from stockroom.plans import analytics, streams
from stockroom.plans import dashboard as dashboard_jobs
from stockroom.streaming import events
from tests.oracle import assert_same, duck

ZONES = ["America/New_York", "Asia/Kolkata"]


@pytest.fixture
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ZONES, indirect=True)
def test_conversions_are_exact(spark, zone):
    rows = [(dt.datetime(2024, 3, 10, 2, 30, 0, 123456),), (dt.datetime(2024, 11, 3, 1, 30),),
            (dt.datetime(2023, 1, 1),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    out = df.select("t", F.unix_micros(ntz_to_instant("t")).alias("us"), instant_to_ntz(ntz_to_instant("t")).alias("back"),
                    (F.col("t") >= ntz_literal("2024-03-10 02:30:00")).alias("after"))
    for r in out.collect():
        assert r.us == (r.t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert r.back == r.t
        assert r.after == (r.t >= dt.datetime(2024, 3, 10, 2, 30))


@pytest.mark.parametrize("zone", ZONES, indirect=True)
def test_batch_jobs_ignore_the_session_zone(spark, data_dir, zone):
    root = f"{data_dir}/sf0.001"
    con = duck(root)
    assert_same(dashboard_jobs.sales_today_job(spark, root), con, dashboard.SALES_TODAY_SQL)
    assert_same(dashboard_jobs.sales_trend_job(spark, root), con, dashboard.SALES_TREND_SQL)
    assert_same(analytics.stale_stock_job(spark, root), con, procurement.STALE_STOCK_SQL)
    assert_same(analytics.daily_sales_summary_job(spark, root), con, procurement.DAILY_SALES_SUMMARY_SQL)
    from stockroom.plans import reports as report_jobs

    days = {r.ID: r.OrderDate and r.OrderDate.date() for r in spark.read.parquet(f"{root}/purchase_order.parquet").collect()}
    assert all(r.Order_Date == days[r.Order_Number] for r in report_jobs.purchase_history_job(spark, root).collect())


@pytest.mark.parametrize("zone", ["America/New_York"], indirect=True)
def test_streams_ignore_the_session_zone(spark, data_dir, out_dir, zone):
    root = f"{data_dir}/sf0.001"
    con = duck(root)
    assert_same(streams.sales_hourly_stream_job(spark, root, out=out_dir("tz-hourly")), con, events.HOURLY_SALES_SQL)
    assert_same(streams.activity_session_stream_job(spark, root, out=out_dir("tz-sessions")), con, events.SESSIONS_SQL)
