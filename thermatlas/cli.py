"""Command-line interface. Run ``python -m thermatlas COMMAND --help`` for details on each job."""

import argparse
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators.links import SAMPLE_SIZE
from thermatlas.operators.long_records import BASE_PERIOD
from thermatlas.operators.rendering import render_heatmaps
from thermatlas.plans import (
    acquisition,
    analysis,
    publishing,
    retention,
    warehouse,
    yearly,
)
from thermatlas.plans.mirror import FileMirror
from thermatlas.queries.catalog import all_queries
from thermatlas.queries.inputs import load_recorded_server
from thermatlas.schema import match_measures
from thermatlas.session import get_spark
from thermatlas.sources.batches import compact_tables
from thermatlas.sources.results import get_current_run, read_results, write_results
from thermatlas.sources.servers import DEFAULT_LISTING, HttpServer, Server
from thermatlas.sources.tables import BATCH_BYTES, read_table, stream_table
from thermatlas.sources.tuple_text import write_tuple_text
from thermatlas.sources.watching import BATCH_ARCHIVES, watch_archives
from thermatlas.streaming.archives import ArchiveIngestion
from thermatlas.streaming.job import StreamJob
from thermatlas.streaming.outages import StationOutages
from thermatlas.streaming.refresh import (
    BUCKETS,
    REFRESH_INTERVAL,
    HeatmapRefresh,
    ResultRefresh,
)
from thermatlas.streaming.reports import (
    DailySummaries,
    DistinctReports,
    LatestConditions,
    MonthlyMeans,
)

_REPORT_STREAMS = {
    "monthly-means": MonthlyMeans,
    "daily-summaries": DailySummaries,
    "latest-conditions": LatestConditions,
    "distinct-reports": DistinctReports,
    "outages": StationOutages,
}
_OPTIONS = {
    "--years": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "the years to work on",
    },
    "--listing": {
        "nargs": "+",
        "default": [DEFAULT_LISTING],
        "help": "index page addresses with {year} in them",
    },
    "--recorded": {
        "metavar": "DATA_DIR",
        "help": "replay this folder's recorded responses; send no requests",
    },
    "--concurrency": {
        "type": int,
        "default": 16,
        "help": "the most requests at a time",
    },
    "--sample": {
        "type": int,
        "default": SAMPLE_SIZE,
        "help": "station files to draw per index page",
    },
    "--all": {"action": "store_true", "help": "take every station file, not a sample"},
    "--seed": {"type": int, "default": 0, "help": "another seed draws another sample"},
    "--resume": {
        "action": "store_true",
        "help": "keep finished archives and downloads; fetch only the rest",
    },
    "--downloads": {"required": True, "help": "the folder of zip archives"},
    "--plain-names": {
        "action": "store_true",
        "help": "take the archives that are named just YEAR_data.zip",
    },
    "--buckets": {
        "type": int,
        "help": "into how many groups of stations or shards a new table is cut",
    },
    "--files": {"required": True, "help": "a folder of *.csv station files"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--fields": {
        "nargs": "+",
        "default": analysis.DEFAULT_PATTERNS,
        "help": "parts of hourly column names",
    },
    "--land": {
        "help": "a Parquet table of land outlines; with it, heatmap images are drawn too"
    },
    "--tuples": {
        "action": "store_true",
        "help": "also save the series as one tuple of text per line",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "--delivery": {
        "required": True,
        "help": "a name for these files; a name is merged only once",
    },
    "--every": {"default": REFRESH_INTERVAL, "help": "how often to look for new input"},
    "--once": {
        "action": "store_true",
        "help": "stop when the input present is used up",
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "the most bytes of archives in one batch",
    },
    "--batch-archives": {
        "type": int,
        "default": BATCH_ARCHIVES,
        "help": "the most archives in one batch",
    },
    "--outlines": {
        "required": True,
        "help": "a Parquet table of the land outlines to draw behind the maps",
    },
    "--timeout": {
        "type": float,
        "default": yearly.TIMEOUT_SECONDS,
        "help": "how many seconds to wait for a year",
    },
    "--fail-on-timeout": {
        "action": "store_true",
        "help": "fail, after publishing the others, if a year times out",
    },
    "--period": {
        "type": int,
        "nargs": 2,
        "default": BASE_PERIOD,
        "help": "the first and last year of the normals",
    },
    "--folder": {"required": True, "help": "a folder that the jobs have written to"},
    "--days": {
        "type": float,
        "default": retention.RETENTION.days,
        "help": "how long replaced output is kept",
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "table": {"choices": list(_REPORT_STREAMS), "help": "the table to maintain"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_SERVER_OPTIONS = ("--years", "--listing", "--recorded", "--concurrency")
_WAIT_OPTIONS = (
    "--years",
    "--downloads",
    "--plain-names",
    "--timeout",
    "--fail-on-timeout",
)
_WATCH_OPTIONS = (
    "--downloads",
    "--plain-names",
    "--batch-bytes",
    "--batch-archives",
    "--every",
    "--once",
)


def _create_server(spark: SparkSession, args: argparse.Namespace) -> Server:
    return (
        load_recorded_server(spark, args.recorded)
        if args.recorded
        else HttpServer(spark, args.listing, args.concurrency)
    )


def _save_optional_outputs(
    spark: SparkSession, args: argparse.Namespace, heatmap_df: DataFrame
) -> None:
    if args.tuples:
        series_df = read_results(spark, f"{args.output}/monthly_series")
        write_tuple_text(
            series_df, match_measures(args.fields), f"{args.output}/monthly_tuples"
        )
    if args.land:
        render_heatmaps(
            heatmap_df, spark.read.parquet(args.land), f"{args.output}/plots"
        )
        print("Images are in", get_current_run(spark, f"{args.output}/plots"))


def _read_archive_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return watch_archives(
        spark, args.downloads, args.plain_names, args.batch_bytes, args.batch_archives
    )


def _run_stream(job: StreamJob, stream_df: DataFrame, args: argparse.Namespace) -> None:
    job.start(stream_df, None if args.once else args.every).awaitTermination()


def acquire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download station files into one zip archive per index page."""
    sample_size = None if args.all else args.sample
    server = _create_server(spark, args)
    acquisition.acquire(
        spark, server, args.downloads, args.years, sample_size, args.seed, args.resume
    ).require_complete()


def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a mirror of loose station files up to date, requesting only those that are new or failed before."""
    FileMirror(spark, args.output).sync(_create_server(spark, args), args.years)


def analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the current archives into location series, monthly series and heatmaps."""
    if args.plain_names:
        heatmap_df = analysis.analyze_plain_archives(
            spark, [args.downloads], args.output, args.fields
        )
    else:
        heatmap_df = analysis.analyze(spark, args.downloads, args.output, args.fields)
    _save_optional_outputs(spark, args, heatmap_df)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mirror every station file of the years and analyse them, as one restartable job."""
    server = _create_server(spark, args)
    heatmap_df = analysis.listings_to_heatmap(
        spark, server, args.downloads, args.output, args.years, args.fields
    )
    _save_optional_outputs(spark, args, heatmap_df)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Wait for the years' archives, and publish each year's text results and maps under fixed paths."""
    inputs = (
        args.downloads,
        args.years,
        args.output,
        spark.read.parquet(args.outlines),
        args.fields,
    )
    result = yearly.await_and_publish_years(
        spark, *inputs, args.timeout, args.fail_on_timeout, args.plain_names
    )
    print(f"Published: {result.published}. Timed out: {result.timed_out}.")


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the location series and monthly series of loose station files."""
    analysis.export_location_series(spark, args.files, args.output, args.fields)
    analysis.export_monthly_series(spark, args.files, args.output, args.fields)
    if args.tuples:
        analysis.export_location_tuple_text(spark, args.files, args.output, args.fields)


def heatmap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the heatmaps from the monthly series saved in the output folder."""
    _save_optional_outputs(
        spark, args, analysis.heatmap_from_saved_series(spark, args.output, args.fields)
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load station files into a typed table that is partitioned by month."""
    warehouse.load_observation_table(spark, args.files, args.output, args.strict)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge delivered station files into the report store, revised reports replacing old ones."""
    warehouse.ReportStore(spark, args.output, args.buckets).merge(
        args.files, args.delivery
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each archive that appears in the download folder, exactly once."""
    _run_stream(
        ArchiveIngestion(spark, args.output), _read_archive_stream(spark, args), args
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep monthly means current as archives appear; with --fields or --land, also the series, scales and images."""
    buckets = args.buckets or BUCKETS
    if args.land or args.fields is not analysis.DEFAULT_PATTERNS:
        outlines_df = spark.read.parquet(args.land) if args.land else None
        job = HeatmapRefresh(spark, args.output, args.fields, outlines_df, buckets)
    else:
        job = ResultRefresh(spark, args.output, buckets=buckets)
    _run_stream(job, _read_archive_stream(spark, args), args)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a table from the live feed of files that are added to the observations."""
    _run_stream(
        _REPORT_STREAMS[args.table](spark, args.output),
        stream_table(spark, args.data, "observations"),
        args,
    )


def pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the stored observations as zipped station files, which the analysis can read."""
    publishing.pack_station_archives(
        read_table(spark, args.data, "observations"), args.downloads
    )


def normals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the long records' climate normals, and each year's departure from them."""
    publishing.publish_anomalies(
        read_table(spark, args.data, "monthly_records"), args.output, tuple(args.period)
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the tables of a stopped job into few folders, without the rows that later batches replaced."""
    for table, partitions in compact_tables(spark, args.folder).items():
        print(f"{table}: {len(partitions)} partitions rewritten")


def expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the list of what newer output replaced long enough ago, as JSON lines. Nothing is deleted."""
    expired_df = retention.find_expired(spark, args.folder, timedelta(days=args.days))
    path_count, total_bytes = (
        write_results(expired_df, args.output, file_format="json")
        .selectExpr("count(*)", "sum(bytes)")
        .first()
    )
    print(
        f"{path_count} paths with {total_bytes or 0} bytes may be removed. They are listed in {get_current_run(spark, args.output)}"
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries, and save its rows as Parquet under its name."""
    write_results(
        all_queries()[args.name](spark, args.data), f"{args.output}/{args.name}"
    )


_COMMANDS = {
    acquire: (
        *_SERVER_OPTIONS,
        "--downloads",
        "--sample",
        "--all",
        "--seed",
        "--resume",
    ),
    sync: (*_SERVER_OPTIONS, "--output"),
    analyze: (
        "--downloads",
        "--plain-names",
        "--output",
        "--fields",
        "--land",
        "--tuples",
    ),
    run: (
        *_SERVER_OPTIONS,
        "--downloads",
        "--output",
        "--fields",
        "--land",
        "--tuples",
    ),
    publish: (*_WAIT_OPTIONS, "--output", "--fields", "--outlines"),
    export: ("--files", "--output", "--fields", "--tuples"),
    heatmap: ("--output", "--fields", "--land", "--tuples"),
    load: ("--files", "--output", "--strict"),
    merge: ("--files", "--output", "--delivery", "--buckets"),
    watch: (*_WATCH_OPTIONS, "--output"),
    refresh: (*_WATCH_OPTIONS, "--output", "--fields", "--land", "--buckets"),
    follow: ("table", "--data", "--output", "--every", "--once"),
    pack: ("--data", "--downloads"),
    normals: ("--data", "--output", "--period"),
    compact: ("--folder",),
    expired: ("--folder", "--days", "--output"),
    query: ("name", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="thermatlas", description="Weather-station analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.job(SparkSession.getActiveSession() or get_spark(), args)
