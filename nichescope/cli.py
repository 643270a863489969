"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nichescope.config import Bounds, KeywordRules
from nichescope.jobs import feed, merges, warehouse
from nichescope.jobs.collection import Collection, plan_feeds, raw_feed
from nichescope.jobs.deliveries import load_delivery
from nichescope.operators.dedup import FEED_KEYS
from nichescope.plans.catalog import all_queries
from nichescope.schemas import COMPETITOR_RAW, DAILY_RAW, ENDPOINTS, INPUT_TABLES, PAGES
from nichescope.session import build_session
from nichescope.sources.feed import read_feed
from nichescope.sources.landing import MANIFEST
from nichescope.streaming import feed as feed_stream
from nichescope.streaming import marts as mart_stream
from nichescope.streaming import responses as response_stream
from nichescope.streaming.batches import read_landing_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nichescope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    options.run(spark, options).show(options.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nichescope", description="Benchmark video channels against their market."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless it is configured elsewhere"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler, *path_options: str) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in path_options:
            command_parser.add_argument(f"--{option}", required=True, metavar="PATH")
        if "rules" in path_options:
            for bound, default in vars(Bounds()).items():
                command_parser.add_argument(
                    f"--{bound.replace('_', '-')}", type=int, default=default
                )
            command_parser.add_argument(
                "--wildcards",
                action="store_true",
                help="read %% and _ in keywords as wildcards",
            )
        return command_parser

    refresh = add_command("refresh", _refresh, "landing", "rules", "target")
    competitor_source = refresh.add_mutually_exclusive_group()
    competitor_source.add_argument(
        "--feed",
        metavar="PATH",
        help="the target of the feed command, as the competitor input",
    )
    competitor_source.add_argument(
        "--collection",
        metavar="PATH",
        help="the target of the resume command, likewise",
    )
    for subparser in (
        refresh,
        add_command("load", _load, "landing", "rules", "target"),
    ):
        subparser.add_argument(
            "--manifest",
            metavar="PATH",
            help="path, file_id, kind and subject_id of each file",
        )
    add_command("register", _register, "target")
    add_command("sql", _sql, "target").add_argument("statement")
    rebuild = add_command("rebuild", _rebuild, "rules", "target")
    rebuild.add_argument(
        "--stages", nargs="+", choices=warehouse.STAGES, default=warehouse.STAGES
    )
    for subparser in (refresh, rebuild):
        subparser.add_argument(
            "--genre-columns",
            action="store_true",
            help="add same-genre figures to the marts",
        )
    resume = add_command("resume", _resume, "landing", "plans", "periods", "target")
    resume.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day of the progress report",
    )
    resume.add_argument(
        "--cycles",
        action="store_true",
        help="start a finished plan over, on top of its feed",
    )
    build_feed = add_command("feed", _feed, "landing", "plans", "target")
    for subparser in (resume, build_feed):
        subparser.add_argument(
            "--key",
            choices=FEED_KEYS,
            default="video",
            help="what the feed has one row for",
        )
    for subparser in (resume, add_command("plan", _plan, "plans", "periods", "target")):
        subparser.add_argument(
            "--ledger",
            metavar="PATH",
            help="finished tasks that were recorded elsewhere",
        )
    stream_parsers = [
        add_command("stream-ingest", _stream_ingest, "landing", "target"),
        add_command("stream-dedup", _stream_dedup, "landing", "target"),
        add_command("stream-weekly", _stream_weekly, "landing", "target"),
        add_command("stream-market", _stream_market, "landing", "rules", "target"),
        add_command("stream-hits", _stream_hits, "landing", "plans", "target"),
        add_command("stream-monitor", _stream_monitor, "landing", "target"),
    ]
    for subparser in stream_parsers:
        subparser.add_argument(
            "--batch-bytes",
            metavar="SIZE",
            help="take a backlog in batches of this size, such as 10g",
        )
    for subparser in (resume, build_feed, *stream_parsers):
        subparser.add_argument(
            "--format",
            choices=("parquet", "json"),
            default="parquet",
            help="of the landed files",
        )

    add_command("merge", _merge, "delivery", "target").add_argument(
        "kind", choices=("competitor", "daily")
    )

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--target", metavar="PATH", help="where a query that stores tables keeps them"
    )
    query.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _read_input_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table from Parquet or from a CSV file with a header."""
    reader = spark.read.schema((INPUT_TABLES | {"manifest": MANIFEST})[name])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', multiLine=True, mode="FAILFAST"
        )
    return reader.parquet(path)


def _load_rules(spark: SparkSession, options: argparse.Namespace) -> KeywordRules:
    return KeywordRules.from_table(
        _read_input_table(spark, options.rules, "keyword_rules"), options.wildcards
    )


def _build_bounds(options: argparse.Namespace) -> Bounds:
    return Bounds(options.shorts_seconds, options.max_seconds, options.max_subscribers)


def _read_plans(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _read_input_table(spark, options.plans, "collection_plans")


def _open_collection(spark: SparkSession, options: argparse.Namespace) -> Collection:
    ledger = (
        _read_input_table(spark, options.ledger, "task_ledger")
        if options.ledger
        else None
    )
    periods = _read_input_table(spark, options.periods, "publish_periods")
    return Collection(
        options.target,
        _read_plans(spark, options),
        periods,
        ledger,
        getattr(options, "key", "video"),
    )


def _read_manifest(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return (
        _read_input_table(spark, options.manifest, "manifest")
        if options.manifest
        else None
    )


def _page_folders(options: argparse.Namespace) -> dict[str, str]:
    return {endpoint: f"{options.landing}/{endpoint}" for endpoint in ENDPOINTS}


def _read_stream(
    spark: SparkSession, options: argparse.Namespace, folder: str, schema: str
) -> DataFrame:
    return read_landing_stream(
        spark, folder, schema, options.format, options.batch_bytes
    )


def _read_page_streams(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    return {
        name: _read_stream(spark, options, path, PAGES)
        for name, path in _page_folders(options).items()
    }


def _read_feed_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _read_stream(spark, options, options.landing, COMPETITOR_RAW)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a full refresh of the warehouse from a landing folder of CSV files."""
    store = warehouse.Warehouse(spark, options.target)
    competitor_feed = (
        read_feed(feed.feed_table(spark, options.feed)) if options.feed else None
    )
    if options.collection:
        competitor_feed = raw_feed(plan_feeds(spark, options.collection))
    rules = _load_rules(spark, options)
    manifest = _read_manifest(spark, options)
    warehouse.refresh(
        store,
        options.landing,
        rules,
        _build_bounds(options),
        competitor_feed,
        manifest,
        options.genre_columns,
    )
    return store.read("report.quality")


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert a folder of newly landed CSV files into the warehouse, keeping the latest values."""
    store = warehouse.Warehouse(spark, options.target)
    load_delivery(
        store,
        options.landing,
        _load_rules(spark, options),
        _build_bounds(options),
        _read_manifest(spark, options),
    )
    return store.read("report.quality")


def _register(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Register the warehouse tables in the catalog's raw, clean and mart schemas, and keep them in sync."""
    warehouse.Warehouse(spark, options.target).register()
    return spark.sql("SHOW VIEWS IN mart")


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild all or selected warehouse stages from the stored raw layer."""
    store = warehouse.Warehouse(spark, options.target)
    rules = _load_rules(spark, options)
    warehouse.rebuild(
        store,
        store.raw_layer(),
        rules,
        _build_bounds(options),
        options.stages,
        options.genre_columns,
    )
    return store.read(
        warehouse.OUTPUT_TABLE_BY_STAGE[max(options.stages, key=warehouse.STAGES.index)]
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL against the warehouse, whose tables are exposed as views such as mart_self_weekly."""
    warehouse.Warehouse(spark, options.target).create_views()
    return spark.sql(options.statement)


def _plan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the list of pending search tasks."""
    return _open_collection(spark, options).publish_work_list()


def _resume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save and record newly landed tasks, and show each plan's progress."""
    collection = _open_collection(spark, options)
    run = collection.collect_cycles if options.cycles else collection.resume
    run(feed.read_pages(spark, _page_folders(options), options.format), options.as_of)
    return collection.progress.read()


def _feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the competitor feed from the responses under search/, video/ and channel/ in a landing folder."""
    plans = _read_plans(spark, options)
    return feed.build_feed(
        spark,
        _page_folders(options),
        plans,
        options.target,
        options.format,
        options.key,
    ).kept


def _stream_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest newly landed feed rows into the raw layer."""
    return feed_stream.ingest(_read_feed_stream(spark, options), options.target)


def _stream_dedup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Deduplicate newly landed feed rows, emitting only videos not seen before."""
    return feed_stream.emit_first_sightings(
        _read_feed_stream(spark, options), options.target
    )


def _stream_weekly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update the weekly mart with newly landed daily rows."""
    daily = _read_stream(spark, options, options.landing, DAILY_RAW)
    return mart_stream.update_weekly_mart(daily, options.target)


def _stream_market(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update the market mart with newly landed feed rows."""
    rules = _load_rules(spark, options)
    return mart_stream.update_market_mart(
        _read_feed_stream(spark, options), rules, options.target, _build_bounds(options)
    )


def _stream_hits(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update the enriched hits with newly landed responses."""
    return response_stream.update_enriched_hits(
        _read_page_streams(spark, options), _read_plans(spark, options), options.target
    )


def _stream_monitor(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update the hourly response counts with newly landed responses."""
    return response_stream.update_hourly_monitor(
        _read_page_streams(spark, options), options.target
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert a delivery of raw rows into the target table, keeping the latest values."""
    if options.kind == "daily":
        return merges.merge_days(
            _read_input_table(spark, options.delivery, "self_daily_raw"), options.target
        )
    return merges.merge_competitors(
        _read_input_table(spark, options.delivery, "competitor_raw"), options.target
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    query = all_queries()[options.name]
    if options.target and "target" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} takes no --target; use --output to keep its result"
        )
    result = query(
        spark, options.data, **({"target": options.target} if options.target else {})
    )
    if not options.output:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)
