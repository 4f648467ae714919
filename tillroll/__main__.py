"""Run the whole jobs from the command line.

    python -m tillroll daytype  --tables DIR --out DIR [--year 2021] [--months 10 11 12]
    python -m tillroll decline  --tables DIR --out DIR [--base 2021] [--current 2022] [--top 10]
    python -m tillroll forecast --tables DIR --out DIR [--year 2022]

``--tables`` is the folder holding ``order_detail.parquet`` and
``sku_detail.parquet``; ``--out`` receives the CSV folders. Result tables
go to the session's catalog. ``--cluster`` applies the cluster sizing of
``tillroll.session.CLUSTER_CONF``; ``--master`` sets the Spark master when
not launched through spark-submit.
"""

from __future__ import annotations

import argparse

from tillroll.plans import reports
from tillroll.session import create_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None)
    p.add_argument("--cluster", action="store_true")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("daytype", "decline", "forecast"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True)
        s.add_argument("--out", required=True)
        if name == "daytype":
            s.add_argument("--year", type=int, default=2021)
            s.add_argument("--months", type=int, nargs="+", default=[10, 11, 12])
        elif name == "decline":
            s.add_argument("--base", type=int, default=2021)
            s.add_argument("--current", type=int, default=2022)
            s.add_argument("--top", type=int, default=10)
        else:
            s.add_argument("--year", type=int, default=2022)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = create_session(f"tillroll-{args.job}", master=args.master, cluster=args.cluster)
    if args.job == "daytype":
        r = reports.run_daytype(spark, args.tables, args.out, args.year, tuple(args.months))
        r.result.show(truncate=False)
        verdict = r.outputs["verdict"].first()
        print(verdict.insight if verdict.insight is not None else "No verdict: a day type has no days")
    elif args.job == "decline":
        r = reports.run_decline(spark, args.tables, args.out, args.base, args.current, args.top)
        r.result.show(truncate=False)
        print(r.outputs["insight"].first().insight)
    else:
        r = reports.run_forecast(spark, args.tables, args.out, args.year)
        r.outputs["monthly"].show()
        r.result.show(truncate=False)
        m = r.outputs["metrics"].first()
        print(f"MAE: {m.mae}  RMSE: {m.rmse}  trend: {r.outputs['trend'].first().trend}")
    for name, path in r.files.items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
