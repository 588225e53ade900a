"""Run one job from the command line and write its result as Parquet.

    python -m pricetide list
    python -m pricetide top_movers /data/tables /data/out/top_movers
    python -m pricetide collect_prices_job /data/tables /data/out        (jobs ending in _job write themselves)
"""

from __future__ import annotations

import inspect
import sys

from pricetide.plans import accounts, cycle, dashboard, exports, history, importing, pages, refresh, search
from pricetide.session import build_session
from pricetide.streaming import dashboard as dashboard_streams
from pricetide.streaming import prices, watch
from pricetide.streaming import search as search_streams

MODULES = (history, dashboard, pages, search, accounts, exports, refresh, cycle, importing, prices, watch, search_streams,
           dashboard_streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = [p.name for p in inspect.signature(fn).parameters.values()]
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str]) -> int:
    jobs = available_jobs()
    if not argv or argv[0] in ("list", "-h", "--help"):
        print("\n".join(sorted(jobs)))
        return 0
    name, tables_dir, out = argv[0], argv[1], argv[2]
    spark = build_session()
    if name.endswith("_job"):
        print(jobs[name](spark, tables_dir, out))
    else:
        jobs[name](spark, tables_dir).write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
