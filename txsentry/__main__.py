"""Command line: run one job over a folder of tables and write its result.

    spark-submit --py-files txsentry.zip txsentry/__main__.py run recent_suspicious --tables /data/monitoring --out /reports/recent
    python -m txsentry run history_by_user --tables /data/monitoring --param user_id=4217
    python -m txsentry list
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from txsentry.jobs import JOBS


def parse_value(text: str):
    """A parameter value: an integer, a number, an ISO-8601 time (UTC unless zoned) or text."""
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return text


def parse_params(items: list[str]) -> dict:
    params = {}
    for item in items:
        name, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param needs name=value, got {item!r}")
        params[name] = parse_value(value)
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txsentry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the tables")
    run.add_argument("--out", help="write the result here as Parquet (default: show it)")
    run.add_argument("--mode", default="errorifexists", help="save mode for --out")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--param", action="append", default=[], help="job parameter name=value (repeatable)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from txsentry.runtime import build_session

    spark = build_session(app_name=f"txsentry-{args.job}")
    result = JOBS[args.job](spark, args.tables, **parse_params(args.param))
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
