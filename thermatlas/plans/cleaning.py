"""Quality control: clean the raw temperature feed and quarantine every rejected reading with its reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from thermatlas.functions.clock import to_epoch_seconds, extract_year
from thermatlas.operators.reports import filter_known_stations, extract_temperatures
from thermatlas.operators.series import monthly_series
from thermatlas.operators.timeseries import stuck_sensor_runs, temperature_spikes
from thermatlas.plans.analysis import save_heatmap
from thermatlas.schema import LOCATION, TEMPERATURE
from thermatlas.skew import bloom_filter_rows
from thermatlas.sources.results import write_results
from thermatlas.workspace import checkpoint, run_concurrently

REJECTION_REASONS = {"superseded": "superseded", "spikes": "spike", "stuck": "stuck"}

# Deduplication keeps the reading that sorts highest by these columns for each station and timestamp.
_DEDUP_ORDER = ("received_at", "temperature", *LOCATION)


def publish_clean_temperatures(reports: DataFrame, folder: str) -> DataFrame:
    """Replace the folder's ``readings``, ``quarantine``, ``monthly_series`` and ``heatmap`` tables.

    Readings are deduplicated to the latest correction before spike and stuck-sensor detection. Returns, per location
    and month, the counts by outcome, the ``mean`` of the valid readings, and the year's ``location_value``.
    """
    readings = extract_temperatures(filter_known_stations(reports)).select(
        "station", "ts", "month", *_DEDUP_ORDER
    )
    latest = readings.groupBy("station", "ts", "month").agg(
        F.max(struct(*_DEDUP_ORDER)).alias("latest"), expr("count(*) > 1 AS has_rivals")
    )
    deduplicated = checkpoint(
        latest.select("station", "ts", "month", "latest.*", "has_rivals")
    )
    flagged = checkpoint(_with_rejection_reason(deduplicated.drop("has_rivals")))
    superseded = _find_superseded_readings(
        readings, deduplicated.filter("has_rivals").drop("has_rivals")
    )
    valid, rejected = run_concurrently(
        reports.sparkSession,
        lambda: write_results(
            flagged.filter("reason IS NULL").drop("reason"), f"{folder}/readings"
        ),
        lambda: write_results(
            flagged.filter("reason IS NOT NULL").unionByName(superseded),
            f"{folder}/quarantine",
        ),
    )
    monthly_stats = checkpoint(
        valid.unionByName(rejected, allowMissingColumns=True)
        .groupBy(*LOCATION, "month")
        .agg(
            *(
                expr(f"count_if(reason = '{reason}') AS {name}")
                for name, reason in REJECTION_REASONS.items()
            ),
            expr("count_if(reason IS NULL) AS kept"),
            expr("avg(if(reason IS NULL, temperature, NULL)) AS mean"),
        )
        .withColumn("year", extract_year("month"))
    )
    series = monthly_series(
        monthly_stats.filter("kept > 0").withColumnRenamed("mean", TEMPERATURE),
        [TEMPERATURE],
    )
    save_heatmap(
        write_results(series, f"{folder}/monthly_series"), [TEMPERATURE], folder
    )
    return monthly_stats.selectExpr(
        "*", "avg(mean) OVER (PARTITION BY year, lat, lon) AS location_value"
    ).drop("year")


def _find_superseded_readings(readings: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the readings superseded by ``latest``. Rows with other keys are filtered out before ``exceptAll``."""
    join_keys = ["station", "ts"]
    duplicates = bloom_filter_rows(readings, latest, join_keys).join(
        latest.select(*join_keys).hint("merge"), join_keys
    )
    return duplicates.exceptAll(latest).withColumn("reason", lit("superseded"))


def _with_rejection_reason(readings: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null if valid. Stuck runs are joined on station and day, never on station alone."""
    with_seconds = readings.withColumn("second", to_epoch_seconds("ts"))
    spikes = temperature_spikes(with_seconds).selectExpr(
        "station", "ts", "'spike' AS spike"
    )
    stuck_runs = stuck_sensor_runs(with_seconds).selectExpr(
        "station AS stuck_at",
        "first_ts",
        "last_ts",
        "explode(sequence(date(first_ts), date(last_ts))) AS day",
    )
    in_stuck_run = expr(
        "station = stuck_at AND date(ts) = day AND ts BETWEEN first_ts AND last_ts"
    )
    flagged = readings.join(spikes, ["station", "ts"], "left").join(
        stuck_runs, in_stuck_run, "left"
    )
    return flagged.selectExpr(
        *readings.columns, "if(stuck_at IS NULL, spike, 'stuck') AS reason"
    )
