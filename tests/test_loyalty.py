"""Retention and return chances of customers: known answers, laws and quality."""

import datetime as dt

import numpy as np
import pytest

from tillroll.operators.loyalty import cohort_retention, customers_at, return_chances
from tillroll.plans import customer_jobs

SCHEMA = "customer_id long, order_ts timestamp_ntz"


def roc_area(scores, labels):
    order = np.argsort(scores, kind="stable")
    _, first, count = np.unique(np.asarray(scores)[order], return_index=True, return_counts=True)
    ranks = np.empty(len(scores))
    ranks[order] = np.repeat(first + (count + 1) / 2, count)
    positive = np.asarray(labels, bool)
    n = positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (~positive).sum())


@pytest.mark.parametrize("folder,least", [("sf01", 0.7), ("sf1", 0.75), ("odd", 0.7)])
def test_forecast_quality(spark, folder, least, request):
    rows = customer_jobs.customer_return_forecast(spark, request.getfixturevalue(folder)).toPandas()
    assert not rows.duplicated(["as_of", "customer_id"]).any() and rows.return_probability.between(0, 1).all()
    earlier, now = (rows[rows.as_of == t] for t in sorted(rows.as_of.unique()))
    assert now.returned.isna().all() and earlier.returned.notna().all() and set(earlier.customer_id) <= set(now.customer_id)
    returned = earlier.returned.astype(bool)
    assert roc_area(earlier.return_probability, returned) >= least
    assert 1 / 1.5 < earlier.return_probability.mean() / returned.mean() < 1.5


def test_later_orders_do_not_reach_back(spark):
    """What comes after a time changes neither its model nor its scores."""
    rng, start = np.random.default_rng(5), dt.datetime(2021, 1, 1)
    rows = [(int(c), start + dt.timedelta(days=int(d))) for c, d in zip(rng.integers(0, 80, 900), rng.integers(0, 700, 900))]
    end = start + dt.timedelta(days=700)
    early = [r for r in rows if r[1] <= end - dt.timedelta(days=90)]

    def chances(orders):
        got = return_chances(spark.createDataFrame([*orders, (999, end)], SCHEMA)).where("returned is not null").collect()
        return {r.customer_id: r.return_probability for r in got}

    assert chances(rows) == pytest.approx(chances(early)) and len(chances(early)) == len({c for c, _ in early})


def test_bounds_of_the_period(spark):
    at = dt.datetime(2022, 1, 1)
    days = [-91, -90, -1, 0, 90, 91]
    (row,) = customers_at(spark.createDataFrame([(1, at + dt.timedelta(days=d)) for d in days], SCHEMA), [at], 90).collect()
    assert (row.orders_before, row.recent_orders, row.next_orders, row.days_since_last, row.days_since_first) == (4, 2, 1, 0, 91)


def test_few_or_no_orders(spark):
    assert return_chances(spark.createDataFrame([], SCHEMA)).collect() == []
    assert cohort_retention(spark.createDataFrame([], SCHEMA)).collect() == []
    one = spark.createDataFrame([(1, dt.datetime(2022, 5, 1))], SCHEMA)
    assert [tuple(r)[1:] for r in return_chances(one).collect()] == [(1, 1, None, 0.5)]
    assert [tuple(r) for r in cohort_retention(one).collect()] == [("2022Q2", 0, 1, 1, 1.0)]


def test_quarters_without_orders_are_filled(spark):
    orders = [(1, dt.datetime(2021, 11, 1)), (1, dt.datetime(2022, 8, 1)), (2, dt.datetime(2021, 12, 1)), (3, dt.datetime(2022, 7, 1))]
    got = cohort_retention(spark.createDataFrame(orders * 2, SCHEMA)).collect()
    assert sorted(tuple(r)[:4] for r in got) == [("2021Q4", 0, 2, 2), ("2021Q4", 1, 2, 0), ("2021Q4", 2, 2, 0), ("2021Q4", 3, 2, 1), ("2022Q3", 0, 1, 1)]
