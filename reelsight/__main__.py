"""Run one named result over a folder of Parquet tables.

    python -m reelsight behavior_stats /data/warehouse --out /data/out/behavior_stats
    python -m reelsight --list

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from reelsight import entrypoints
from reelsight.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == entrypoints.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelsight", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="result to compute")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the available results")
    args = parser.parse_args(argv)
    results = available()
    if args.list or not args.name:
        print("\n".join(sorted(results)))
        return
    spark = build_session(args.master, args.shuffle_partitions)
    df = results[args.name](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
