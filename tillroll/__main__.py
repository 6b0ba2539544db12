"""Command line: run one job over a folder of shop tables.

    python -m tillroll list
    python -m tillroll show monthly_trend /data/shop [--limit 20]
    python -m tillroll save frequent_itemsets /data/shop /data/out/itemsets
    python -m tillroll report /data/shop /data/out/report
"""

from __future__ import annotations

import argparse

from tillroll.catalog import jobs
from tillroll.plans.report import run_report
from tillroll.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tillroll")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    show = sub.add_parser("show")
    show.add_argument("job")
    show.add_argument("data_dir")
    show.add_argument("--limit", type=int, default=20)
    save = sub.add_parser("save")
    save.add_argument("job")
    save.add_argument("data_dir")
    save.add_argument("out")
    rep = sub.add_parser("report")
    rep.add_argument("data_dir")
    rep.add_argument("out")
    for s in (show, save, rep):
        s.add_argument("--master", default=None)
    args = p.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session("tillroll", master=args.master)
    if args.cmd == "show":
        registry[args.job](spark, args.data_dir).show(args.limit, truncate=False)
    elif args.cmd == "save":
        registry[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    else:
        run_report(spark, args.data_dir, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
