"""Command line: run the full refresh, or any catalogue job, on a data folder.

    python -m vitrine refresh DATA_DIR [--warehouse DIR] [--csv]
    python -m vitrine job NAME DATA_DIR [--show N] [--output DIR]
    python -m vitrine jobs
    python -m vitrine stream LANDING_DIR FEED_FILES OUT_DIR --checkpoint DIR

``refresh`` exits with status 1 when the data-quality gate fails; with
``--csv`` it reads the CSV files in DATA_DIR and reports on each.  ``stream``
processes the catalogue files that have landed since its last run (the
checkpoint keeps its state) and appends their lines, flagged first arrival
or repeat, to OUT_DIR.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys


def _jobs() -> dict:
    from vitrine.plans import catalogue_jobs as J
    names = {}
    for name, fn in vars(J).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != J.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names[name.removesuffix("_query")] = fn
    for helper in ("raw_catalogue", "lines", "feed_files", "product_facts", "enriched",
                   "cleaned", "observations", "build", "load_star"):
        names.pop(helper, None)
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine")
    sub = parser.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("refresh", help="ingest, clean, load, publish views, check and gate")
    r.add_argument("data_dir")
    r.add_argument("--warehouse", default=None)
    r.add_argument("--csv", action="store_true", help="DATA_DIR holds catalogue files as CSV")
    j = sub.add_parser("job", help="run one catalogue job")
    j.add_argument("name")
    j.add_argument("data_dir")
    j.add_argument("--show", type=int, default=20)
    j.add_argument("--output", default=None, help="write the result as Parquet here")
    sub.add_parser("jobs", help="list the jobs")
    st = sub.add_parser("stream", help="load newly landed catalogue files")
    st.add_argument("landing_dir")
    st.add_argument("feed_files", help="Parquet delivery log")
    st.add_argument("out_dir")
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--files-per-batch", type=int, default=None, help="instead of batches by size")
    args = parser.parse_args(argv)

    if args.cmd == "jobs":
        print("\n".join(sorted(_jobs())))
        return 0

    from vitrine.session import build_session
    spark = build_session()
    if args.cmd == "stream":
        from vitrine.sources.catalogue import read_feed_files
        from vitrine.streaming import catalogue_stream as cs
        files = read_feed_files(spark, args.feed_files)
        cs.load_all(spark, args.landing_dir, files, args.out_dir, args.checkpoint, args.files_per_batch)
        print(f"staging rows: {cs.read_table(spark, f'{args.out_dir}/catalogue', 'staging').count()}")
        return 0
    if args.cmd == "refresh":
        from vitrine.operators.quality import QualityGateFailed
        from vitrine.plans.jobs import passed, refresh, refresh_csv
        try:
            if args.csv:
                result, per_file = refresh_csv(spark, args.data_dir, args.warehouse)
                per_file.orderBy("file_id").show(truncate=False)
            else:
                result = refresh(spark, os.path.join(args.data_dir, "catalogue_rows.parquet"), args.warehouse)
            passed(result)
        except QualityGateFailed as failure:
            print(f"quality gate failed: {failure}", file=sys.stderr)
            return 1
        result.summary.show(truncate=False)
        result.checks.show(truncate=False)
        return 0
    df = _jobs()[args.name](spark, args.data_dir)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)
    if args.name == "quality_gate" and not df.first()["succes"]:
        print("quality gate failed", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
