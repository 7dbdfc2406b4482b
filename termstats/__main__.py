"""Run one job over a folder of tables from the command line.

    python -m termstats JOB TABLES_DIR [--out PATH] [--show N] [--set NAME=VALUE ...]
    python -m termstats report_from_files FEED PHRASES OUT_DIR [--set n_top=20]

``spark-submit termstats/__main__.py JOB ...`` runs a job on a cluster with the submitted settings.

JOB is a function name from ``termstats.plans`` (feed, corpus, authors, archive,
watchlist, estimates, conversations, discovery, outputs) or ``termstats.streaming.jobs``; ``--set`` gives its other
parameters, such as ``n``, ``n_top`` or ``threshold``. ``--out`` writes the result as
Parquet, otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from termstats.session import job_session

_MODULES = [
    "termstats.plans.feed",
    "termstats.plans.corpus",
    "termstats.plans.authors",
    "termstats.plans.archive",
    "termstats.plans.watchlist",
    "termstats.plans.estimates",
    "termstats.plans.conversations",
    "termstats.plans.discovery",
    "termstats.plans.outputs",
    "termstats.streaming.jobs",
]


def find_job(name: str):
    """The job function called ``name`` (or ``name_job``) defined in one of the job modules."""
    if not name.startswith("_"):
        for module_name in _MODULES:
            module = importlib.import_module(module_name)
            for candidate in (name, f"{name}_job"):
                job = getattr(module, candidate, None)
                if callable(job) and getattr(job, "__module__", None) == module_name:
                    return job
    raise SystemExit(f"unknown job: {name}")


def _setting(text: str) -> tuple[str, int | float | str]:
    name, _, value = text.partition("=")
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            continue
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="termstats", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("paths", nargs="+", help="folder of tables, or the paths that the job takes")
    parser.add_argument("--set", nargs="*", type=_setting, default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    result = find_job(args.job)(job_session(), *args.paths, **dict(args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
