"""Command line: build every table of a study, or one named result.

    python -m epitrace build INPUT_DIR OUTPUT_DIR
    python -m epitrace job NAME INPUT_DIR OUTPUT_DIR
    python -m epitrace validate INPUT_DIR

Study settings are given as --set NAME=VALUE, for example --set index_event=lab --set window_days=90.
INPUT_DIR holds one ``<table>.parquet`` file or folder per input table.
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import replace

from epitrace.config import StudyConfig
from epitrace.plans import jobs
from epitrace.plans.build import build_fact_tables
from epitrace.session import build_session
from epitrace.sources.versions import ResultStore


def study_config(settings: list[str]) -> StudyConfig:
    """The default study with the given NAME=VALUE settings; lists are separated by commas."""
    values = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        default = getattr(StudyConfig(), name)
        if isinstance(default, bool):
            values[name] = text.lower() == "true"
        elif isinstance(default, tuple):
            values[name] = tuple(text.split(","))
        elif isinstance(default, dt.date):
            values[name] = dt.date.fromisoformat(text)
        else:
            values[name] = type(default)(text)
    return replace(StudyConfig(), **values)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="epitrace", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="run the whole chain, storing every node")
    build.add_argument("input_dir")
    build.add_argument("output_dir")
    one = sub.add_parser("job", help="compute one named result and publish it below the output folder")
    one.add_argument("name")
    one.add_argument("input_dir")
    one.add_argument("output_dir")
    check = sub.add_parser("validate", help="check input schemas and print table counts")
    check.add_argument("input_dir")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="change a study setting")
    args = parser.parse_args(argv)
    config = study_config(args.set)

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "build":
        for name, df in build_fact_tables(spark, args.input_dir, args.output_dir, config).items():
            print(name, df.count())
    elif args.command == "job":
        fn = getattr(jobs, args.name, None) or getattr(jobs, f"{args.name}_job")
        print(ResultStore(spark, args.output_dir).publish(args.name, fn(spark, args.input_dir, config)).count())
    else:
        jobs.validate_inputs(spark, args.input_dir).show(truncate=False)


if __name__ == "__main__":
    main()
