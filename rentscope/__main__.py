"""Run one query over a folder of tables.

    python -m rentscope QUERY --tables DIR [--out PATH] [--show N] [--master local[8]]
    python -m rentscope --tables DIR --collect-into OUT --version V

Without ``--out`` the first rows are printed; with it the result is written as
parquet.  ``python -m rentscope --list`` names every query.  ``--collect-into``
runs the daily collection job (see ``rentscope.plans.jobs.run_collection``) and
prints the folders it wrote.
"""

from __future__ import annotations

import argparse
import sys

from rentscope.catalog import queries
from rentscope.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="rentscope", description=__doc__.splitlines()[0])
    p.add_argument("query", nargs="?")
    p.add_argument("--tables", help="folder holding the crawl tables")
    p.add_argument("--out", help="write the result as parquet here")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master", default=None)
    p.add_argument("--list", action="store_true")
    p.add_argument("--collect-into", help="run the daily collection job, writing its tables here")
    p.add_argument("--version", type=int, help="registry and worklist version the job writes")
    args = p.parse_args(argv)
    if args.collect_into:
        if not args.tables or args.version is None:
            p.error("--collect-into needs --tables and --version")
        from rentscope.plans.jobs import run_collection

        written = run_collection(build_session(args.master), args.tables, args.collect_into, args.version)
        print("\n".join(f"{name}: {path}" for name, path in sorted(written.items())))
        return 0
    catalog = queries()
    if args.list or not args.query:
        print("\n".join(sorted(catalog)))
        return 0
    if args.query not in catalog or not args.tables:
        p.error("give a known query and --tables")
    spark = build_session(args.master)
    df = catalog[args.query](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
