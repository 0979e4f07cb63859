"""Command line: list the queries, or run one over a folder of raw exports.

    python -m emporium list
    python -m emporium run NAME DATA_DIR [--master local[8]] [--rows 50] [--output PATH]
"""

from __future__ import annotations

import argparse
import inspect

from emporium import queries


def published() -> dict[str, callable]:
    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emporium")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list every query with its purpose")
    run = sub.add_parser("run", help="run one query and print or write its result")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--master", default=None)
    run.add_argument("--rows", type=int, default=50)
    run.add_argument("--output", default=None, help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(published().items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    from emporium.session import build_session

    spark = build_session(master=args.master)
    df = published()[args.name](spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
