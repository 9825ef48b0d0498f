"""Command-line interface: ``python -m reelkin COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from reelkin.errors import ReelkinError, SettingsError
from reelkin.jobs import JOBS
from reelkin.plans.ingest import convert
from reelkin.plans.serving import infer
from reelkin.plans.training import train
from reelkin.settings import Settings
from reelkin.sources.scratch import scratch_scope
from reelkin.sources.versions import (
    get_current_version,
    read_table,
    replace_tables,
    list_unused_versions,
)

log = logging.getLogger("reelkin")

MAX_DISPLAY_ROWS = 50


def _convert(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    location = settings.required("log_path")
    plays = convert(spark, args.archives, location, strict=settings.strict)
    version = get_current_version(spark, location)
    log.info("wrote %d plays to %s", plays.count(), version.path("log"))
    log.info(
        "set aside %d bad arrays and unreadable files",
        version.read(spark, "rejects").count(),
    )


def _train(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    train(spark, settings)
    log.info(
        "set aside %d bad lines",
        read_table(spark, settings.model_location, "rejects").count(),
    )


def _recommend(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    users = None
    if args.user:
        users = spark.createDataFrame(
            [(user,) for user in set(args.user)], "user_id bigint"
        )
    elif args.requests:
        users = (
            spark.read.parquet(args.requests)
            .selectExpr("bigint(user_id) as user_id")
            .dropna()
            .distinct()
        )
    _write_or_show(
        infer(spark, settings, users, everyone=args.everyone),
        args.output,
        order=["user_id", "rank"],
    )


def _run(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    accepts_location = "location" in inspect.signature(job).parameters
    if args.location and not accepts_location:
        raise SettingsError(
            f"{args.job} stores nothing itself; use --output to keep its result"
        )
    if accepts_location and not args.location:
        log.warning(
            "without --location, what %s stores is deleted when the command ends",
            args.job,
        )
    _write_or_show(
        job(
            spark,
            args.data_dir,
            **({"location": args.location} if args.location else {}),
        ),
        args.output,
    )


def _list_unused(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    for version_dir in list_unused_versions(spark, args.location):
        print(version_dir)


def _write_or_show(
    df: DataFrame, output_path: str | None, order: Sequence[str] = ()
) -> None:
    if output_path:
        log.info(
            "stored the result in %s", replace_tables(output_path, data=df).path("data")
        )
    else:
        (df.orderBy(*order) if order else df).show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelkin", description="Collaborative filtering on logs of plays."
    )
    parser.add_argument(
        "--settings", help="a TOML file of settings; options override it"
    )
    parser.add_argument("--log-file", help="also append progress messages to this file")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=handler)
        return subparser

    convert_parser = add_command("convert", _convert, "turn .npz dumps into a text log")
    convert_parser.add_argument("archives", help="an .npz file or a folder of them")
    convert_parser.add_argument("log_path", nargs="?", help="where to store the log")

    train_parser = add_command(
        "train", _train, "train on a text log and store the model"
    )
    train_parser.add_argument(
        "log_path", nargs="?", help="a text file, a folder of them or a converted log"
    )
    train_parser.add_argument("--num-buckets", type=int)

    recommend_parser = add_command(
        "recommend",
        _recommend,
        "recommend from the stored model, by default for a random user",
    )
    target_group = recommend_parser.add_mutually_exclusive_group()
    target_group.add_argument(
        "--user", type=int, action="append", help="a user id; may be repeated"
    )
    target_group.add_argument(
        "--requests", help="a Parquet table with a user_id column"
    )
    target_group.add_argument("--everyone", action="store_true")
    recommend_parser.add_argument(
        "--watched",
        dest="watched_path",
        help="an existing watched matrix, instead of --model",
    )
    recommend_parser.add_argument(
        "--features",
        dest="features_path",
        help="the feature table that goes with --watched",
    )
    recommend_parser.add_argument("--list-length", type=int)
    recommend_parser.add_argument("--seed", type=int, help="fixes the random user")

    run_parser = add_command("run", _run, "run a job on a data folder")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="see the jobs command"
    )
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument("--location", help="where the job keeps its model or state")

    add_command(
        "unused",
        _list_unused,
        "list the version folders that a location no longer needs",
    ).add_argument("location")
    add_command("jobs", None, "list the jobs")

    for subparser in (convert_parser, train_parser):
        subparser.add_argument(
            "--strict", action="store_true", default=None, help="fail on any bad input"
        )
    for subparser in (train_parser, recommend_parser):
        subparser.add_argument(
            "--model", dest="model_location", help="where the model is stored"
        )
    for subparser in (recommend_parser, run_parser):
        subparser.add_argument(
            "--output", help="store all rows here instead of showing the first"
        )
    return parser


def _resolve_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    settings = Settings.from_file(args.settings) if args.settings else Settings()
    if overrides["model_location"]:
        settings = replace(settings, watched_path=None, features_path=None)
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _configure_logging(log_file: str | None) -> None:
    log.handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file)] if log_file else []),
    ]
    for handler in log.handlers:
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    log.setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. The master and resources come from the Spark configuration."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    _configure_logging(args.log_file)
    try:
        settings = _resolve_settings(args)
        spark = SparkSession.builder.appName("reelkin").getOrCreate()
        with scratch_scope(spark):
            args.action(spark, settings, args)
    except ReelkinError as error:
        log.error("%s", error)
        return 1
    return 0
