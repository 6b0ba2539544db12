"""The command line lists every job and runs the report."""

import os

from fixture import write_fixture

from tillroll.__main__ import main
from tillroll.catalog import jobs


def test_list(capsys):
    main(["list"])
    out = capsys.readouterr().out.splitlines()
    names = [line.split(":", 1)[0] for line in out]
    assert names == sorted(jobs())
    assert {"frequent_itemsets", "monthly_trend", "full_report_run", "streaming_status_upsert"} <= set(names)


def test_show_and_report(spark, workdir, capsys):
    shop = write_fixture(spark, os.path.join(workdir, "shop"))
    main(["show", "weekly_density", shop])
    assert "Friday" in capsys.readouterr().out
    out = os.path.join(workdir, "report")
    main(["report", shop, out])
    assert os.path.isdir(os.path.join(out, "seasonal", "monthly_trend.csv"))
    assert "category/top_categories.json" in capsys.readouterr().out
