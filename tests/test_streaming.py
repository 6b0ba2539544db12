"""Streaming and incremental jobs: any split into batches, restarts and
reruns end equal to the batch result."""

import datetime as dt
import os

import pytest
from compare import duck, rows_of_spark, rows_of_sql
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.plans.quality_sql import INGEST_ORDERS_SQL
from tillroll.plans.seasonal_sql import CATEGORY_QUARTER_COUNTS_SQL, MONTHLY_TREND_SQL
from tillroll.plans.status_sql import CURRENT_ORDER_STATUS_SQL
from tillroll.sources.tables import read_table
from tillroll.streaming import incremental, jobs
from tillroll.streaming.streaming_sql import PAIR_COUNTS_WITH_TOTAL_SQL


def land_in_files(spark, data_dir, table, order_col, folder, parts):
    """Write ``table`` as ``parts`` files in ``order_col`` order, oldest first."""
    tie = "update_id" if table == "status_updates" else "order_id"
    df = read_table(spark, data_dir, table).withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, tie)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(p)
        paths.append(p)
    files = []
    for i, p in enumerate(paths):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        target = os.path.join(folder, "landing", f"{i:03d}.parquet")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(os.path.join(p, f), "rb") as src, open(_hidden(target), "wb") as dst:
            dst.write(src.read())
        files.append(target)
    return files


def _hidden(path):
    # The file source skips names starting with a dot: staged, not yet landed.
    return os.path.join(os.path.dirname(path), "." + os.path.basename(path))


def release(files, upto):
    """Make the first ``upto`` files visible, with increasing times."""
    base = 1_700_000_000
    for i, f in enumerate(files[:upto]):
        if os.path.exists(_hidden(f)):
            os.replace(_hidden(f), f)
        os.utime(f, (base + i, base + i))


def test_incremental_orders_restart(spark, sf001, workdir):
    files = land_in_files(spark, sf001, "shop_orders", "ingested_at", workdir, 4)
    landing = os.path.dirname(files[0])
    state = os.path.join(workdir, "state")
    release(files, 2)
    first = incremental.incremental_orders_load_to(spark, sf001, state, 1, source_path=landing).count()
    release(files, 4)
    out = incremental.incremental_orders_load_to(spark, sf001, state, 1, source_path=landing)
    assert first < out.count()
    assert rows_of_spark(out) == rows_of_sql(duck(sf001), INGEST_ORDERS_SQL)
    again = incremental.incremental_orders_load_to(spark, sf001, state, 1, source_path=landing)
    assert rows_of_spark(again) == rows_of_sql(duck(sf001), INGEST_ORDERS_SQL)


def test_status_upsert_out_of_order(spark, sf001, workdir):
    files = land_in_files(spark, sf001, "status_updates", "received_at", workdir, 3)
    release(files, 3)
    landing = os.path.dirname(files[0])
    got = jobs.streaming_status_upsert_to(spark, sf001, os.path.join(workdir, "s"), 1, source_path=landing)
    assert rows_of_spark(got) == rows_of_sql(duck(sf001), CURRENT_ORDER_STATUS_SQL)


def test_monthly_stream_in_batches(spark, sf001, workdir):
    files = land_in_files(spark, sf001, "shop_orders", "ingested_at", workdir, 3)
    release(files, 3)
    landing = os.path.dirname(files[0])
    got = jobs.streaming_monthly_trend_to(spark, sf001, os.path.join(workdir, "m"), 1, source_path=landing)
    assert rows_of_spark(got) == rows_of_sql(duck(sf001), MONTHLY_TREND_SQL)


def test_quarter_stream_lines_before_headers(spark, sf001, workdir):
    files = land_in_files(spark, sf001, "order_lines", "order_id", workdir, 3)
    release(files, 3)
    landing = os.path.dirname(files[0])
    got = jobs.streaming_category_quarter_counts_to(spark, sf001, os.path.join(workdir, "q"), 1, source_path=landing)
    assert rows_of_spark(got) == rows_of_sql(duck(sf001), CATEGORY_QUARTER_COUNTS_SQL)


def _cutoffs(spark, data_dir, parts):
    o = read_table(spark, data_dir, "shop_orders")
    lo, hi = o.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    step = (hi - lo) / parts
    return [lo + step * i for i in range(1, parts)] + [None]


def test_backfill_runs_then_noop(spark, sf001, workdir):
    state = os.path.join(workdir, "b")
    for upto in _cutoffs(spark, sf001, 3):
        incremental.refresh_monthly_counts(spark, sf001, state, upto)
    progress = incremental.Progress(spark, state).last()
    out = incremental.refresh_monthly_counts(spark, sf001, state)
    assert incremental.Progress(spark, state).last() == progress
    assert rows_of_spark(out) == rows_of_sql(duck(sf001), MONTHLY_TREND_SQL)


def test_pair_counts_in_batches(spark, sf001, workdir):
    state = os.path.join(workdir, "p")
    for upto in _cutoffs(spark, sf001, 3):
        incremental.refresh_pair_counts(spark, sf001, state, upto)
    out = incremental.refresh_pair_counts(spark, sf001, state, dt.datetime(2100, 1, 1))
    assert rows_of_spark(out) == rows_of_sql(duck(sf001), PAIR_COUNTS_WITH_TOTAL_SQL)


def test_status_history_refresh_by_arrival(spark, sf001, workdir):
    from tillroll.plans.status_sql import ORDER_STATUS_HISTORY_SQL

    state = os.path.join(workdir, "h")
    u = read_table(spark, sf001, "status_updates")
    lo, hi = u.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / 4
    for upto in [lo + step, lo + 2 * step, lo + 3 * step, None]:
        incremental.refresh_status_history(spark, sf001, state, upto)
    again = incremental.refresh_status_history(spark, sf001, state)
    assert rows_of_spark(again) == rows_of_sql(duck(sf001), ORDER_STATUS_HISTORY_SQL)


def test_current_status_merge_is_idempotent(spark, sf001, workdir):
    state = os.path.join(workdir, "c")
    u = read_table(spark, sf001, "status_updates")
    lo, hi = u.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / 3
    for upto in [lo + step, lo + 2 * step, None]:
        out = incremental.refresh_current_status(spark, sf001, state, upto)
    expected = rows_of_sql(duck(sf001), CURRENT_ORDER_STATUS_SQL)
    assert rows_of_spark(out) == expected
    again = incremental.refresh_current_status(spark, sf001, state, replay=True)
    assert rows_of_spark(again) == expected


@pytest.mark.parametrize("job", [jobs.streaming_monthly_trend, jobs.streaming_status_upsert], ids=lambda j: j.__name__)
def test_folder_given_as_uri(spark, sf001, job):
    assert sorted(map(repr, job(spark, f"file://{sf001}").collect())) == sorted(map(repr, job(spark, sf001).collect()))
