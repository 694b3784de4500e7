"""Regional temperature series adjusted for bias from changes in location coverage."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from thermatlas.schema import LOCATION


def coverage_adjusted_series(monthly: DataFrame) -> DataFrame:
    """Estimate each hemisphere's monthly ``level`` from the least-squares fit ``mean = level + location offset``.

    The offsets are eliminated in closed form, leaving one normal equation per month. Its coefficients are sums
    over locations, so they are aggregated in one distributed pass, and the small system is then solved exactly.
    """
    hemisphere = expr("if(y >= 0, 'north', 'south') AS hemisphere")
    series = monthly.groupBy(hemisphere, *LOCATION).agg(
        expr("collect_list(struct(month, mean)) AS series")
    )
    terms = series.selectExpr("hemisphere", "series.month", "series.mean").mapInPandas(
        _compute_equation_terms,
        "hemisphere string, month string, other string, overlap double, locations bigint,"
        " total double, centred double, shared double",
    )
    sums = [expr(f"sum({name}) AS {name}") for name in terms.columns[3:]]
    return (
        terms.groupBy("hemisphere", "month", "other")
        .agg(*sums)
        .groupBy("hemisphere")
        .applyInPandas(
            _solve_levels,
            "hemisphere string, month string, locations bigint, raw_mean double, level double",
        )
    )


def _compute_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums for the month-by-month matrix. Per-month sums are stored on the diagonal."""
    for batch in batches:
        for hemisphere, series in batch.groupby("hemisphere"):
            months, col_idx = np.unique(
                np.concatenate(series["month"].tolist()).astype(str),
                return_inverse=True,
            )
            lengths = series["month"].map(len).to_numpy()
            row_idx = np.repeat(np.arange(len(series)), lengths)
            observed, means = np.zeros((2, len(series), len(months)))
            observed[row_idx, col_idx], means[row_idx, col_idx] = 1, np.concatenate(
                series["mean"].tolist()
            )

            weights = observed / lengths[:, None]
            overlap = weights.T @ observed
            month_idx, other_idx = np.nonzero(overlap)
            monthly_sums = {
                "locations": observed.sum(axis=0).astype(np.int64),
                "total": means.sum(axis=0),
                "centred": means.sum(axis=0) - weights.T @ means.sum(axis=1),
                "shared": (weights * means).sum(axis=0),
            }
            keys = {
                "hemisphere": hemisphere,
                "month": months[month_idx],
                "other": months[other_idx],
            }
            diagonal = {
                name: values[month_idx] * (month_idx == other_idx)
                for name, values in monthly_sums.items()
            }
            yield pd.DataFrame(
                keys | {"overlap": overlap[month_idx, other_idx]} | diagonal
            )


def _solve_levels(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one hemisphere's equations, constraining location offsets to average zero per connected component."""
    months = terms[terms["month"] == terms["other"]].sort_values("month")
    overlap = (
        terms.pivot(index="month", columns="other", values="overlap")
        .fillna(0)
        .to_numpy()
    )
    connected = overlap > 0
    for _ in range(len(months).bit_length()):
        connected = connected.astype(float) @ connected > 0
    # The equations determine each component's levels only up to a constant, so add the zero-mean constraint.
    matrix = np.diag(months["locations"]) - overlap + connected * np.diag(overlap)
    level = np.linalg.solve(
        matrix, months["centred"] + connected @ months["shared"].to_numpy()
    )
    result = months.assign(raw_mean=months["total"] / months["locations"], level=level)
    return result[["hemisphere", "month", "locations", "raw_mean", "level"]]
