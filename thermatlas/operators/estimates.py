"""Approximate aggregates from sketches and samples, and outlier-resistant means."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from thermatlas.operators.reports import (
    coerce_numeric,
    filter_known_stations,
    extract_temperatures,
    unpivot_fields,
)
from thermatlas.schema import LOCATION, MEASURES
from thermatlas.skew import find_skewed_keys, join_null_safe, with_group_totals
from thermatlas.workspace import checkpoint

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^16 registers give distinct counts a standard error of about 0.4%.
SKETCH_BITS = 16
# Location-months with more distinct temperatures than this are clipped in distributed passes, not in a single row.
HISTOGRAM_BINS = 10_000

_MONTH_KEY = (*LOCATION, "month")


def estimate_measure_quantiles(reports: DataFrame) -> DataFrame:
    """Count the numeric values per field and month, and estimate their 2nd, 50th and 98th percentiles."""
    quantile_args = f"array(0.02, 0.5, 0.98), {QUANTILE_ACCURACY}"
    monthly = (
        coerce_numeric(reports.selectExpr("month", *MEASURES), MEASURES)
        .groupBy("month")
        .agg(
            *[
                expr(
                    f"struct(count({name}) AS n, percentile_approx({name}, {quantile_args}) AS q) AS {name}"
                )
                for name in MEASURES
            ]
        )
    )
    value_templates = {
        "readings": "{}.n",
        "p02": "{}.q[0]",
        "p50": "{}.q[1]",
        "p98": "{}.q[2]",
    }
    unpivoted = unpivot_fields(monthly, ["month"], MEASURES, value_templates)
    return unpivoted.filter("readings > 0").selectExpr(
        "field", "month", *value_templates
    )


def estimate_distinct_coverage(reports: DataFrame) -> DataFrame:
    """Estimate distinct counts of stations, locations and station-hours per month, per year and overall.

    Reports are aggregated once into monthly HyperLogLog sketches, which are merged for longer periods.
    """
    sketch_keys = {
        "stations": "xxhash64(station)",
        # xxhash64 skips nulls, so include a null flag to distinguish which coordinate is missing.
        "locations": "xxhash64(lat, lat IS NULL, lon)",
        "station_hours": "xxhash64(station, substr(DATE, 1, 13))",
    }
    monthly_sketches = (
        filter_known_stations(reports)
        .groupBy("month")
        .agg(
            expr("count(*) AS reports"),
            *[
                expr(f"hll_sketch_agg({key}, {SKETCH_BITS}) AS {name}")
                for name, key in sketch_keys.items()
            ],
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(month, substr(month, 1, 4), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            expr("sum(reports) AS reports"),
            *[
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in sketch_keys
            ],
        )
    )


def estimate_mean_from_sample(
    yearly: DataFrame, one_in_n: int = 10, min_samples: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each year's mean value and its standard error from an exact-size random sample of locations.

    The locations with the lowest hashes are sampled. The hash's leading bits distribute each year evenly over
    4,096 bins, so a location's rank is the total size of the preceding bins plus its rank within its own bin.
    """
    hashed = yearly.selectExpr(
        "*", f"xxhash64({int(seed)}L, year, lat, lat IS NULL, lon) AS lot"
    )
    hashed = hashed.selectExpr("*", "shiftright(lot, 52) AS bin")
    bin_offsets = (
        hashed.groupBy("year", "bin")
        .agg(expr("count(value) AS size"))
        .selectExpr(
            "year",
            "bin",
            "sum(size) OVER (PARTITION BY year ORDER BY bin) - size AS skipped",
            "sum(size) OVER (PARTITION BY year) AS locations",
        )
    )
    ranked = hashed.selectExpr(
        "*", "row_number() OVER (PARTITION BY year, bin ORDER BY lot, lat, lon) AS rank"
    )
    sampled = join_null_safe(ranked, bin_offsets, ["year", "bin"]).filter(
        f"skipped + rank <= greatest({min_samples}, ceil(locations / {one_in_n}))"
    )
    standard_error = "stddev_samp(value) * sqrt((1 - count(*) / locations) / count(*))"
    return sampled.groupBy("year", "locations").agg(
        expr("count(*) AS sampled"),
        expr("avg(value) AS estimate"),
        expr(f"if(count(*) = locations, 0, {standard_error}) AS standard_error"),
    )


def clipped_monthly_means(
    reports: DataFrame, n_sigma: float = 3, max_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute monthly mean temperatures with iterative sigma clipping, repeated until no outliers remain.

    An outlier is more than ``n_sigma`` standard deviations from the mean of the remaining readings.
    Clipping runs on each month's histogram, whose size depends on the distinct values, not the reading count.
    """
    if n_sigma < 1:
        raise ValueError(
            "Clipping closer than one standard deviation could remove every reading"
        )
    histogram = checkpoint(
        extract_temperatures(reports)
        .groupBy(*_MONTH_KEY, "temperature")
        .agg(expr("count(*) AS copies"))
    )
    inlier_sql = f"abs({{value}} - {{mean}}) <= {n_sigma} * {{deviation}} + 1e-6"
    skewed = find_skewed_keys(histogram, _MONTH_KEY, max_bins)
    if skewed is None:
        return _clip_within_rows(histogram, inlier_sql)
    non_skewed = _clip_within_rows(
        join_null_safe(histogram, skewed, _MONTH_KEY, "anti"), inlier_sql
    )
    return non_skewed.unionByName(
        _clip_distributed(
            join_null_safe(histogram, skewed, _MONTH_KEY, "semi"), inlier_sql
        )
    )


def _clip_within_rows(histogram: DataFrame, inlier_sql: str) -> DataFrame:
    """Sigma-clip each histogram in one row. Every pass removes a bin until convergence, so one per bin suffices."""

    def count_sql(bins: str) -> str:
        return f"aggregate({bins}, 0L, (n, b) -> n + b.copies)"

    def mean_sql(bins: str, term: str = "b.temperature") -> str:
        return f"aggregate({bins}, 0D, (total, b) -> total + b.copies * {term}) / {count_sql(bins)}"

    stddev = f"sqrt({mean_sql('state.bins', 'pow(b.temperature - centre, 2)')})"
    inliers = f"filter(state.bins, b -> {inlier_sql.format(value='b.temperature', mean='centre', deviation='spread')})"
    next_state = """struct(rest AS bins, state.rounds + int(size(rest) < size(state.bins)) AS rounds,
                        size(rest) IN (0, size(state.bins)) AS is_settled)"""
    # Bind each value to a name by transforming a one-element array, so that it is evaluated only once.
    for name, value in (
        ("rest", inliers),
        ("spread", stddev),
        ("centre", mean_sql("state.bins")),
    ):
        next_state = f"transform(array({value}), {name} -> {next_state})[0]"
    init_state = "struct(bins, 0 AS rounds, false AS is_settled)"
    return (
        histogram.groupBy(*_MONTH_KEY)
        .agg(expr("sort_array(collect_list(struct(temperature, copies))) AS bins"))
        .selectExpr(
            "*",
            f"aggregate(bins, {init_state}, (state, _) -> if(state.is_settled, state, {next_state})) AS last",
        )
        .selectExpr(
            *_MONTH_KEY,
            f"{count_sql('bins')} AS readings",
            f"{count_sql('last.bins')} AS kept",
            "last.rounds",
            f"{mean_sql('bins')} AS raw_mean",
            f"{mean_sql('last.bins')} AS clipped_mean",
        )
    )


def _clip_distributed(histogram: DataFrame, inlier_sql: str) -> DataFrame:
    """Sigma-clip with distributed aggregation in each iteration. ``removed_in`` records when a bin was removed."""
    bins = checkpoint(histogram.selectExpr("*", "0 AS removed_in"))
    weight = "if(removed_in = 0, copies, 0)"
    is_inlier = inlier_sql.format(
        value="temperature", mean="total / kept", deviation="sqrt(squares / kept)"
    )
    for iteration in itertools.count(1):
        with_totals = with_group_totals(
            bins,
            _MONTH_KEY,
            ["temperature"],
            kept=("sum", weight),
            total=("sum", f"{weight} * temperature"),
        )
        sum_of_squares = ("sum", f"{weight} * pow(temperature - total / kept, 2)")
        with_squares = with_group_totals(
            with_totals, _MONTH_KEY, ["temperature"], squares=sum_of_squares
        )
        removed_in = (
            f"if(removed_in > 0 OR {is_inlier}, removed_in, {iteration}) AS removed_in"
        )
        bins = checkpoint(with_squares.selectExpr(*histogram.columns, removed_in))
        if bins.filter(f"removed_in = {iteration}").isEmpty():
            break
    return bins.groupBy(*_MONTH_KEY).agg(
        expr("sum(copies) AS readings"),
        expr(f"sum({weight}) AS kept"),
        expr("max(removed_in) AS rounds"),
        expr("sum(copies * temperature) / sum(copies) AS raw_mean"),
        expr(f"sum({weight} * temperature) / sum({weight}) AS clipped_mean"),
    )
