"""Every job by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import approx_jobs, basket_jobs, customer_jobs, export_jobs, mining_jobs, model_jobs, quality_jobs, report, seasonal_jobs, status_jobs
from tillroll.streaming import incremental, itemsets
from tillroll.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    basket_jobs,
    mining_jobs,
    seasonal_jobs,
    quality_jobs,
    status_jobs,
    approx_jobs,
    model_jobs,
    streaming_jobs,
    incremental,
    itemsets,
    customer_jobs,
    export_jobs,
]

_REPORT_JOBS = {
    "full_report_run": report.full_report_run,
    "category_rules_report": report.category_rules_report,
    "payment_category_rules_report": report.payment_category_rules_report,
    "refund_rules_report": report.refund_rules_report,
}

_SKIP = {"tables", "lines_of", "current_status_of", "refund_sets", "refund_examples", "leaf_month_sketches"}


def _takes_spark_and_folder(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in required] == ["spark", "data_dir"]


def jobs() -> dict[str, Job]:
    """Public ``(spark, data_dir)`` jobs of the package, by function name."""
    out: dict[str, Job] = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if (
                inspect.isfunction(fn)
                and getattr(fn, "__module__", None) == mod.__name__
                and not name.startswith("_")
                and not name.endswith("_to")
                and name not in _SKIP
                and _takes_spark_and_folder(fn)
            ):
                out[name] = fn
    out.update(_REPORT_JOBS)
    return dict(sorted(out.items()))
