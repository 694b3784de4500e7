"""Tests for main text extraction. All sites and pages are synthetic."""

import random
import re
from collections import Counter, defaultdict
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, table
from tests.support import assert_same_rows, data_dir, read_table_rows
from thermatlas import skew
from thermatlas.llm import main_text, queries
from thermatlas.llm.html_blocks import (
    FURNITURE,
    pack_blocks,
    resolve_hints,
    extract_text_blocks,
    unpack_blocks,
)
from thermatlas.llm.main_text import TemplateRules, extract_main_text
from thermatlas.llm.suffix_array import count_shared_substrings, sort_suffixes

LEGAL_NOTICE = (
    "All of this belongs to the owners and may not be copied without their leave."
)


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_line(seed: int, num_words: int = 40) -> str:
    return " ".join(prose(seed, num_words).split())


def extract_texts(spark, rows, **options):
    return extract_main_text(pages(spark, rows), **options).select("page_id", "text")


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 9))
def test_suffix_array_finds_all_shared_substrings(tokens, length):
    order, _ = sort_suffixes(np.array(tokens), length)
    assert [tokens[i : i + length] for i in order] == sorted(
        tokens[i : i + length] for i in range(len(tokens))
    )
    expected = defaultdict(set)
    for start in range(len(tokens) - length + 1):
        expected[tuple(tokens[start : start + length])].add(start // 10)
    actual = zip(
        *count_shared_substrings(np.array(tokens), np.arange(len(tokens)) // 10, length)
    )
    counts = {tuple(tokens[start : start + length]): count for start, count in actual}
    assert counts == {
        substring: len(page_ids) for substring, page_ids in expected.items()
    }


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<P>a \n <b>b</b>c &amp;lt; &#x41;&eacute;<br>d<p>e",
            ["a bc &lt; Aé", "d", "e"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2</p>',
            ["1 < 2"],
        ),
        (
            "<nav>m<div>n</div></nav><div class='side ad'>x</div><p class=notice>y<p>z<button>b</button>",
            ["z"],
        ),
        (
            "<div class='has-sidebar shadow'>a</div></span><div hidden>b</div><p><a href=x>all link</a>",
            ["a"],
        ),
        (
            "<article><header><h1>t</h1></header>a<div id=comments><article>c</article></div></article>",
            ["t", "a"],
        ),
        ("<form><main>kept</main>field</form><p>cut <a href='", ["kept", "cut"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<a b='" * 50_000, ["deep"]),
    ],
    ids=["text", "raw", "furniture", "lookalikes", "article", "broken", "deep"],
)
def test_extracts_content_blocks(html, expected):
    assert [
        block.text
        for block in resolve_hints(extract_text_blocks(html))
        if block.zone != FURNITURE
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<form>",
                "</form>",
                "<nav>",
                "<article>",
                "<p>",
                "é\n",
                "&#10;",
                "a b c d e f ",
            ]
        )
    )
)
def test_pack_unpack_round_trip_preserves_blocks_and_hints(fragments):
    blocks = extract_text_blocks("".join(fragments))
    restored = unpack_blocks(*pack_blocks(blocks))
    assert [block[:3] for block in restored] == [block[:3] for block in blocks]
    assert [block.zone for block in resolve_hints(restored)] == [
        block.zone for block in resolve_hints(blocks)
    ]


def test_duplicate_pages_do_not_skew_bundles_and_template_join_does_not_shuffle_pages(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(main_text, "BUNDLE_BYTES", 20_000)
    bodies = [make_line(max(n, 900)) for n in range(960)]
    rows = [
        (n, "http://a.example/", f"<div>{body}</div><p>{LEGAL_NOTICE}")
        for n, body in enumerate(bodies)
    ]
    extracted_df = extract_texts(spark, rows)
    assert_same_rows(extracted_df, enumerate(bodies))
    assert (
        max(Counter(extracted_df.selectExpr("spark_partition_id()").collect()).values())
        < 450
    )
    plan = extracted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(bundle#\d+L, \d+\)", plan)


@pytest.mark.parametrize("shard_bytes", [4 << 20, 3000, 300])
def test_removes_repeated_unmarked_boilerplate_at_any_shard_size(spark, shard_bytes):
    template = (
        "<div>Start Shop</div><div>{}</div><div>{} "
        + LEGAL_NOTICE
        + "</div><div>Open daily</div>"
    )
    rows = [
        (
            n,
            f"https://Big.example:80/{n}",
            template.format(make_line(n), make_line(-n - 1, 9) + f" end{n}"),
        )
        for n in range(40)
    ]
    expected = [
        (n, f"{make_line(n)}\n{make_line(-n - 1, 9)} end{n}") for n in range(40)
    ]
    other_host_row = (99, "https://small.example/", f"<div>{LEGAL_NOTICE}</div>")
    assert_same_rows(
        extract_texts(spark, [*rows, other_host_row], shard_bytes=shard_bytes),
        [*expected, (99, LEGAL_NOTICE)],
    )


@pytest.mark.parametrize("shard_bytes", [4 << 20, 5000, 300])
def test_removes_unmarked_rotating_ads_but_keeps_equally_frequent_quotations(
    spark, shard_bytes
):
    template = "<div>{}</div><div><h1>{}</h1><p>{}<p>{}</div><div>{}</div>"
    bodies = [
        (f"Story {n}", make_line(n), make_line(1000 + n % 30, 12)) for n in range(60)
    ]
    ads = [make_line(1000 + n % 30, 12) for n in range(67)]
    rows = [
        (n, "http://a.example/", template.format(ads[n], *body, ads[n + 7]))
        for n, body in enumerate(bodies)
    ]
    assert_same_rows(
        extract_texts(spark, rows, shard_bytes=shard_bytes),
        enumerate(map("\n".join, bodies)),
    )


@pytest.mark.parametrize(
    "shard_bytes, broadcast_rows", [(4 << 20, 1_000_000), (40_000, 0)]
)
def test_removes_many_rotating_texts_and_notice_from_large_host(
    spark, monkeypatch, shard_bytes, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rows, expected = [], []
    for n in range(1500):
        body = f"start{n} {make_line(n, 20)} end{n}"
        notice = f"<p>{LEGAL_NOTICE}" if n % 10 == 0 else ""
        rows.append(
            (
                n,
                "http://a.example/",
                f"<div>{make_line(5000 + n % 700, 12)}</div><div><p>{body}{notice}</div>",
            )
        )
        expected.append((n, body))
    assert_same_rows(extract_texts(spark, rows, shard_bytes=shard_bytes), expected)


def test_keeps_duplicate_articles_with_different_ads(spark):
    template = "<div>{}</div><div><p>{}</div>"
    rows = [
        (
            n,
            "http://a.example/",
            template.format(make_line(5000 + n % 149, 12), make_line(n // 2)),
        )
        for n in range(400)
    ]
    assert_same_rows(
        extract_texts(spark, rows), [(n, make_line(n // 2)) for n in range(400)]
    )


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_substring_at_frequency_threshold_is_counted_in_shards_where_it_is_rare(
    spark, monkeypatch, broadcast_rows, tag
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(main_text, "_REPORTED", 0.75)
    rows, expected = [], []
    for host in range(6):
        notice_count = 20 - host % 2
        for n in range(200):
            blocks = [
                f"story {n} of site {host}",
                *([LEGAL_NOTICE] if n < notice_count else []),
            ]
            html = "".join(f"<{tag}>{text}</{tag}>" for text in blocks)
            rows.append((len(rows), f"http://site{host}.example/", html))
            expected.append(
                (len(expected), blocks[0] if notice_count == 20 else "\n".join(blocks))
            )
    rules = TemplateRules(fixed=(3, 0.1), rotating=(3, 0.1), slot_share=2.0)
    rules = rules._replace(in_article=rules.fixed) if tag == "article" else rules
    assert_same_rows(
        extract_texts(spark, rows, rules=rules, shard_bytes=5200), expected
    )


def test_keeps_duplicates_and_quotations_but_removes_line_common_to_all_articles(spark):
    bodies = (
        [make_line(0)] * 30
        + [make_line(n) for n in range(1, 7)]
        + [f"{make_line(n)}\n{make_line(50)}" for n in range(7, 14)]
    )
    template = (
        "<div class=ad>offer {}</div><article><p>{}<p>" + LEGAL_NOTICE + "</article>"
    )
    rows = [
        (n, "http://news.example/", template.format(n, body.replace("\n", "<p>")))
        for n, body in enumerate(bodies)
    ]
    assert_same_rows(extract_texts(spark, rows), enumerate(bodies))


def test_teaser_article_does_not_replace_main_text(spark):
    body, teaser = make_line(100), make_line(101, 10)
    cases = [
        (
            f"<div>{body}</div><article>{teaser}</article><footer>{LEGAL_NOTICE}</footer>",
            f"{body}\n{teaser}",
        ),
        (
            f"<div>Open daily</div><main>{body}</main><article>{teaser}</article>",
            f"{body}\n{teaser}",
        ),
        (f"<div>{teaser}</div><article>{body}</article>", body),
        *(
            (
                f"<div>{make_line(n)}</div><article>{make_line(102, 60)}</article>",
                make_line(n),
            )
            for n in range(6)
        ),
    ]
    rows = [
        (n, "http://a.example/" if n > 2 else None, html)
        for n, (html, _) in enumerate(cases)
    ]
    assert_same_rows(extract_texts(spark, rows), enumerate(text for _, text in cases))


def test_markup_hints_remove_boilerplate_but_never_main_text(spark):
    aside = f"<div class='widget PopularPosts'>{make_line(2, 15)}</div><form><p>{make_line(3, 12)}</form>"
    comments = f"<div id=comments><article><p>{make_line(4, 900)}</article></div>"
    templates = [
        "<form><article><p>{}</article>{}</form>",
        "<div class=content-sidebar-wrap><article><p>{}</article>{}</div>",
        "<div class='widget Blog'><article><p>{}</article></div>{}",
        "<article class='post comments-open'><p>{}</article>{}",
        "<div class='entry-content share-enabled'><p>{}</div>{}",
        "<article><div class='entry-content share-enabled'><p>{}</div>{}</article>",
        "<div class=share-this>" * 20_000 + "{}{}",
    ]
    rows = [
        (n, f"http://{n}.example/", template.format(make_line(1), aside + comments))
        for n, template in enumerate(templates)
    ]
    body_html = "<h2 id=binary-search>a</h2><section id=social-history><p>b</section><p>c <span class=hljs-comment>d</span>"
    body_html += "<pre>e <span class='token comment'>f</span></pre><div class=inline-ad-unit>advert</div>"
    rows += [
        (-1, None, f"<article>{body_html}</article>"),
        (-2, None, "<form>Name: <input> Password: <input></form>"),
    ]
    assert_same_rows(
        extract_texts(spark, rows),
        [*enumerate([make_line(1)] * len(templates)), (-1, "a\nb\nc d\ne f"), (-2, "")],
    )


def test_repetition_filter_runs_before_markup_hints(spark):
    template = f"<div>{make_line(500, 300)}</div><div class='story share-enabled'>{{}}</div><div>page {{}}</div>"
    rows = [
        (n, "http://a.example/", template.format(f"start{n} {make_line(n)} end{n}", n))
        for n in range(10)
    ]
    assert_same_rows(
        extract_texts(spark, rows),
        [(n, f"start{n} {make_line(n)} end{n}\npage {n}") for n in range(10)],
    )


@pytest.mark.parametrize(
    "layout", ["<div><p>{}<p>{}</div>", "<div>{}</div><section>{}</section>"]
)
def test_keeps_duplicate_articles_with_a_unique_line(spark, layout):
    blocks = [(make_line(n // 2, 200), make_line(100 + n, 12)) for n in range(20)]
    rows = [
        (n, "http://a.example/", layout.format(*page_blocks))
        for n, page_blocks in enumerate(blocks)
    ]
    assert_same_rows(extract_texts(spark, rows), enumerate(map("\n".join, blocks)))


@pytest.mark.parametrize("shard_bytes", [4 << 20, 4000])
def test_pages_without_semantic_markup_match_block_frequency_reference(
    spark, shard_bytes
):
    rng = random.Random(0)
    rules = TemplateRules()
    sites = defaultdict(dict)
    for page_id in range(180):
        host = page_id % 3
        notices = [
            make_line(9000 + n, 12)
            for n in range(6)
            if rng.random() < (0.1, 0.3, 0.4, 0.5)[(n + host) % 4]
        ]
        paragraphs = [make_line(10 * page_id + n, 60) for n in range(len(notices) + 1)]
        sites[host][page_id] = [
            block for pair in zip(paragraphs, notices) for block in pair
        ] + paragraphs[-1:]
    rows, expected = [], []
    for host, site in sites.items():
        page_counts = Counter(
            block for blocks in site.values() for block in set(blocks)
        )
        for page_id, blocks in site.items():
            rows.append(
                (
                    page_id,
                    f"https://{host}.example/{page_id}",
                    "".join(f"<div>{b}</div>" for b in blocks),
                )
            )
            expected.append(
                (
                    page_id,
                    "\n".join(
                        b for b in blocks if page_counts[b] < rules.fixed[1] * len(site)
                    ),
                )
            )
    assert_same_rows(extract_texts(spark, rows, shard_bytes=shard_bytes), expected)


def test_handles_edge_case_rows(spark):
    long_text = make_line(1, 100_000)
    rows = [
        (1, None, None),
        (2, "http://a.example", ""),
        (None, "junk", "bare"),
        (3, "http://a.example", f"<p>{long_text}"),
    ]
    rows += [(4, None, f"<p>{LEGAL_NOTICE}<p>{n}") for n in (1, 1, 2, 3)]
    expected = [
        (1, ""),
        (2, ""),
        (None, "bare"),
        (3, long_text),
        *((4, f"{LEGAL_NOTICE}\n{n}") for n in (1, 1, 2, 3)),
    ]
    assert_same_rows(extract_texts(spark, rows), expected)
    assert extract_texts(spark, []).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_page_main_text_on_sample_data(spark, scale):
    input_dir = data_dir(scale)
    expected = []
    menus_by_host = defaultdict(lambda: defaultdict(list))
    for page in read_table_rows(input_dir, "pages"):
        menus_by_host[page["url"].split("/")[2]][
            re.search("<nav>.*</nav>", page["html"])[0]
        ].append(page["page_id"])
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    report_df = queries.page_main_text(spark, input_dir)
    assert_same_rows(report_df.select("page_id", "url", "text", "n_chars"), expected)

    # If a host mostly reuses its menus, repetition alone must detect them. Duplicate pages are excluded.
    text_counts = Counter(row[2] for row in expected)
    text_by_id = {row[0]: row[2] for row in expected}
    detected_ids = {
        row.page_id for row in report_df.filter("template_words > 0").collect()
    }
    for ids_by_menu in menus_by_host.values():
        num_pages = sum(map(len, ids_by_menu.values()))
        unique_page_groups = [
            [page_id for page_id in ids if text_counts[text_by_id[page_id]] == 1]
            for ids in ids_by_menu.values()
        ]
        shared_menu_pages = {
            page_id for ids in unique_page_groups if len(ids) > 1 for page_id in ids
        }
        assert shared_menu_pages <= detected_ids or len(shared_menu_pages) < max(
            5, 0.7 * num_pages
        )
    assert detected_ids or scale == "sf0.01"
