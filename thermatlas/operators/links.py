"""Build a download manifest from the links on index pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import endswith, expr, lit, posexplode

from thermatlas.functions.evaluation import once
from thermatlas.functions.html_text import href_attributes, href_value
from thermatlas.skew import top_n_per_group, pair_consecutive_rows

STATION_FILE_SUFFIX = ".csv"
SAMPLE_SIZE = 10


def extract_links(pages: DataFrame) -> DataFrame:
    """Explode each page's ``html`` into one row per link, with its zero-based position ``pos`` and its ``href``."""
    attributes = pages.select(
        "*", posexplode(href_attributes("html")).alias("pos", "_attribute")
    )
    return attributes.withColumn("href", once(href_value("_attribute"))).drop(
        "html", "_attribute"
    )


def has_suffix(col_name: str, suffix: str = STATION_FILE_SUFFIX) -> Column:
    """Check whether a link or archive member name ends with exactly ``suffix``, with no trailing query string."""
    return endswith(col_name, lit(suffix))


def filter_links(links: DataFrame, suffix: str = STATION_FILE_SUFFIX) -> DataFrame:
    """Keep links whose ``href`` ends with ``suffix``, which selects station files by default."""
    return links.filter(has_suffix("href", suffix))


def resolve_links(links: DataFrame) -> DataFrame:
    """Add ``file_url``, the page URL concatenated with the href, and ``file_name``, the href's last path segment."""
    return links.selectExpr(
        "*", "url || href AS file_url", "substring_index(href, '/', -1) AS file_name"
    )


def count_candidates(links: DataFrame, per: Sequence[str] = ("url",)) -> DataFrame:
    """Count the ``candidates`` available to :func:`sample_links` in each group."""
    return links.groupBy(*per).agg(expr("count(*) AS candidates"))


def sample_links(
    links: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    per: Sequence[str] = ("url",),
) -> DataFrame:
    """Sample exactly ``size`` links per group, or all if there are fewer, uniformly without replacement.

    Links are ranked by a hash of the seed, ``url`` and ``pos``, so reruns and task retries select the same links.
    """
    return top_n_per_group(
        links, per, [expr(f"xxhash64({int(seed)}L, url, pos)"), "url", "pos"], size
    )


def number_draws(sampled: DataFrame, per: Sequence[str] = ("url",)) -> DataFrame:
    """Add ``draw``, the one-based row number of each sampled link in its group, ordered by ``url`` and ``pos``."""
    return sampled.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(per)} ORDER BY url, pos) AS draw",
    )


def diff_listings(fetches: DataFrame) -> DataFrame:
    """Return the station files ``added`` to or ``removed`` from each URL's listing between consecutive fetches."""
    pairs = pair_consecutive_rows(
        fetches, ["url"], ["fetched_at", "listing_id"], "date(fetched_at)"
    )
    unpivoted_pairs = pairs.selectExpr(
        "url",
        "later.listing_id",
        "earlier.listing_id AS previous_listing_id",
        "stack(2, later.listing_id, true, earlier.listing_id, false) AS (page, is_later)",
    )
    links = filter_links(
        extract_links(fetches.selectExpr("listing_id AS page", "html"))
    )
    group_keys = ["listing_id", "href", "url", "previous_listing_id"]
    return (
        links.join(unpivoted_pairs, "page")
        .groupBy(*group_keys)
        .agg(
            expr("bool_or(is_later) AS is_listed"),
            expr("bool_or(NOT is_later) AS was_listed"),
        )
        .filter("is_listed != was_listed")
        .selectExpr(*group_keys, "if(is_listed, 'added', 'removed') AS change")
    )
