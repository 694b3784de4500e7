from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.support import assert_same_rows, collect_rows
from thermatlas.operators import links
from thermatlas.queries import acquisition as queries

PAGES = {
    """<a href="A.csv">A</a><A HREF='B.csv'><a class="f" href=sub/C.csv>""": [
        "A.csv",
        "B.csv",
        "sub/C.csv",
    ],
    '<a\n href = " padded " ><a href=""><a href><a href=>': [" padded ", "", "", ""],
    '<a title="1 > 0" href="A"><a title="href=no" data-href="no" href="B">': ["A", "B"],
    '<a href="first" href="second"><a/href="slash"/><a id="x"href="tight">': [
        "first",
        "slash",
        "tight",
    ],
    '<a name="top"><a data-href="no"><abbr href="no"><link href="no"></a href="no"><a hreflang="no">': [],
    '<!-- <a href="no"> --><a href="A"><!--><a href="B"><!-- <a href="no">': ["A", "B"],
    """<script>'<a href="no"></scriptx>'</SCRIPT ><style a="b"><a href="no"></style><a href="A">""": [
        "A"
    ],
    '<script><!--</script><a href="A"><!-- <script> --><a href="B"><script><a href="no">': [
        "A",
        "B",
    ],
    """<img alt='<a href="no">'><p title="<!--"><a href="A">--> 1 < 2 <a href="B">""": [
        "A",
        "B",
    ],
    """<a href="it's"><a href='say "x"'><a href=a"b><a href="never closed>""": [
        "it's",
        'say "x"',
        'a"b',
    ],
    '<a href="a&amp;b&lt;&eacute;&amp;amp;&nope;&">': ["a&b<é&amp;&nope;&"],
    '<a href="?a&copy=1&copy 2&ampx&amp">': ["?a&copy=1© 2&ampx&"],
    '<a href="&#46;&#x2E;&#0046c&#128512;&#128;&#0;&#xD800;&#99999999999;&#;">': [
        "...c😀€\ufffd\ufffd\ufffd&#;"
    ],
}


def test_extract_links_follows_html_parsing_rules(spark):
    pages_df = spark.createDataFrame(
        [(page, page) for page in PAGES] + [("null", None)], "page string, html string"
    )
    expected = [
        (page, pos, href)
        for page, hrefs in PAGES.items()
        for pos, href in enumerate(hrefs)
    ]
    assert_same_rows(links.extract_links(pages_df), expected)


def test_extracts_all_links_from_large_page(spark):
    page = (
        "<!--"
        + "x" * 500_000
        + "--><a "
        + "b=c " * 50_000
        + 'href="A">'
        + '<a href="B.csv">' * 20_000
    )
    links_df = links.extract_links(spark.createDataFrame([(page,)], "html string"))
    assert dict(links_df.groupBy("href").count().collect()) == {"A": 1, "B.csv": 20_000}


def test_extract_links(spark, tables):
    expected = [
        (page["listing_id"], pos, href, href.endswith(".csv"))
        for page in brute_force.successful_fetches(tables)
        for pos, href in enumerate(brute_force.extract_hrefs(page["html"]))
    ]
    assert_same_rows(queries.extract_links(spark, tables), expected)


def expected_station_links(tables: str) -> list[tuple]:
    pages = brute_force.current_listings(tables).values()
    return [
        (page["url"], page["year"], *link)
        for page in pages
        for link in brute_force.extract_csv_links(page["html"])
    ]


def test_filter_and_resolve_links(spark, tables):
    expected = expected_station_links(tables)
    assert_same_rows(queries.filter_links(spark, tables), expected)
    expected_resolved = [
        (url, year, pos, href, url + href, href.split("/")[-1])
        for url, year, pos, href in expected
    ]
    assert_same_rows(queries.resolve_links(spark, tables), expected_resolved)


def test_listing_changes(spark, tables):
    expected, previous_by_url = [], {}
    for page in brute_force.successful_fetches(tables):
        current_hrefs = {
            href for _, href in brute_force.extract_csv_links(page["html"])
        }
        previous_id, previous_hrefs = previous_by_url.get(
            page["url"], (None, current_hrefs)
        )
        for href in current_hrefs ^ previous_hrefs:
            change = "added" if href in current_hrefs else "removed"
            expected.append(
                (page["listing_id"], href, page["url"], previous_id, change)
            )
        previous_by_url[page["url"]] = page["listing_id"], current_hrefs
    assert_same_rows(queries.listing_changes(spark, tables), expected)


def test_samples_up_to_ten_links_per_page(spark, tables):
    candidates = expected_station_links(tables)
    sampled = collect_rows(queries.sample_links(spark, tables))
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(candidates)
    candidate_counts = Counter(link[0] for link in candidates)
    assert Counter(link[0] for link in sampled) == {
        url: min(count, 10) for url, count in candidate_counts.items()
    }


def test_samples_up_to_ten_links_per_year(spark, tables):
    candidates_by_year = defaultdict(dict)
    for url, year, pos, href in expected_station_links(tables):
        candidates_by_year[year][url, pos] = url + href, href.split("/")[-1]
    sampled = sorted(queries.sample_links_per_year(spark, tables).collect())
    for year, candidates in candidates_by_year.items():
        rows = [row for row in sampled if row.year == year]
        assert [row.draw for row in rows] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert [(row.url, row.pos) for row in rows] == sorted(
            {(row.url, row.pos) for row in rows}
        )
        assert all(
            candidates[row.url, row.pos] == (row.file_url, row.file_name)
            for row in rows
        )
        assert {row.candidates for row in rows} == {len(candidates)}


def test_samples_are_uniform_and_depend_only_on_the_seed(spark):
    candidates_df = spark.range(40_000).selectExpr(
        "string(id DIV 20) AS url", "int(id % 20) AS pos"
    )
    sampled_df = links.sample_links(candidates_df, size=5)
    assert [
        count for _, count in sampled_df.groupBy("pos").count().collect()
    ] == pytest.approx([500] * 20, abs=80)
    assert_same_rows(
        links.sample_links(candidates_df.repartition(3), size=5), sampled_df
    )
    assert set(collect_rows(links.sample_links(candidates_df, size=5, seed=1))) != set(
        collect_rows(sampled_df)
    )
