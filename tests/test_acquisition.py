import re
import zipfile
from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_rows,
    read_stored_bytes,
    read_zip_members,
)
from thermatlas.plans import acquisition
from thermatlas.plans.analysis import listings_to_heatmap
from thermatlas.queries import acquisition as queries
from thermatlas.queries.inputs import load_recorded_server
from thermatlas.sources.downloads import DownloadStore
from thermatlas.sources.results import read_results
from thermatlas.sources.servers import HttpServer, Server


@dataclass
class SpyServer:
    """Server wrapper that records requested URLs and fails after ``waves`` calls to ``fetch_files``."""

    server: Server
    waves: int = 99
    pages: list = field(default_factory=list)
    files: list = field(default_factory=list)

    def fetch_listings(self, years, skip=None):
        pages_df = self.server.fetch_listings(years, skip)
        self.pages += [row.url for row in pages_df.collect()]
        return pages_df

    def fetch_files(self, requests, store):
        self.waves -= 1
        if self.waves < 0:
            raise ConnectionError("stopped")
        self.files += [row.file_url for row in requests.collect()]
        return self.server.fetch_files(requests, store)


def expected_mirror_members(input_dir: str) -> list[tuple]:
    return [
        (
            archive["url"],
            name,
            archive["year"],
            archive["sources"][name],
            len(content),
            brute_force.md5(content),
        )
        for archive in brute_force.expected_mirror_archives(input_dir)
        for name, content in archive["members"].items()
    ]


def test_fetch_files(spark, tables, tmp_path):
    pages = brute_force.current_listings(tables)
    responses = brute_force.resolve_responses(tables)
    link_counts = Counter(
        url + href
        for url, page in pages.items()
        for _, href in brute_force.extract_csv_links(page["html"])
    )
    expected = []
    for url, count in link_counts.items():
        retried, status, body = responses[url]
        failure = ("unanswered" if status is None else "refused", None, None)
        outcome = ("ok", len(body), brute_force.md5(body)) if status == 200 else failure
        expected.append((url, count, retried, status, *outcome))
    assert_same_rows(queries.fetch_files(spark, tables), expected)
    assert_same_rows(
        queries.keep_successful(spark, tables),
        [(row[0], *row[5:]) for row in expected if row[3] == 200],
    )

    acquisition.fetch_files(
        load_recorded_server(spark, tables),
        queries.resolve_links(spark, tables),
        str(tmp_path),
    )
    successful_downloads = (
        read_results(spark, f"{tmp_path}/downloads").filter("outcome = 'ok'").collect()
    )
    bodies = {row.file_url: read_stored_bytes(row.file) for row in successful_downloads}
    assert bodies == {
        url: responses[url][2] for url in link_counts if responses[url][1] == 200
    }
    failed_urls = {
        row.file_url for row in read_results(spark, f"{tmp_path}/failed").collect()
    }
    assert failed_urls == {url for url in link_counts if responses[url][1] != 200}


def test_acquire_all_archives(spark, tables):
    assert_same_rows(
        queries.acquire_all_archives(spark, tables), expected_mirror_members(tables)
    )


def test_acquire_sampled_archives(spark, tables):
    sampled_links = queries.sample_links(spark, tables).collect()
    responses = brute_force.resolve_responses(tables)
    expected, expected_sizes = [], []
    for url, page in brute_force.current_listings(tables).items():
        links = sorted((row.pos, row.href) for row in sampled_links if row.url == url)
        packed_links = {
            href.split("/")[-1]: (pos, href)
            for pos, href in links
            if responses[url + href][1] == 200
        }.values()
        expected_sizes.append(
            (
                url,
                page["year"],
                len(packed_links),
                sum(len(responses[url + href][2]) for _, href in packed_links),
            )
        )
        for sample_rank, (pos, href) in enumerate(links, start=1):
            _, status, body = responses[url + href]
            md5 = brute_force.md5(body) if (pos, href) in packed_links else None
            expected.append(
                (
                    url,
                    sample_rank,
                    page["year"],
                    len(brute_force.extract_csv_links(page["html"])),
                    pos,
                    href,
                    status,
                    md5,
                )
            )
    assert_same_rows(queries.acquire_sampled_archives(spark, tables), expected)
    assert_same_rows(queries.acquire(spark, tables).drop("archive"), expected_sizes)


def test_pack_by_year_deduplicates_files(spark, tables, tmp_path):
    sorted_archives = sorted(
        brute_force.expected_mirror_archives(tables), key=lambda archive: archive["url"]
    )
    expected = {
        (str(archive["year"]), name): body
        for archive in sorted_archives
        for name, body in archive["members"].items()
    }
    acquisition.pack_by_year(
        load_recorded_server(spark, tables),
        queries.resolve_links(spark, tables),
        str(tmp_path),
        3,
    )
    packed_members = [
        ((path.name[:4], name), body)
        for path in tmp_path.iterdir()
        for name, body in read_zip_members(path).items()
    ]
    assert sorted(packed_members) == sorted(expected.items())
    totals_df = queries.pack_archives(spark, tables).selectExpr(
        "sum(members)", "sum(member_bytes)"
    )
    assert collect_rows(totals_df) == [
        (len(expected), sum(map(len, expected.values())))
    ]


def test_rerun_writes_new_archive_version_per_listing(spark, awkward_dir, tmp_path):
    server = SpyServer(load_recorded_server(spark, awkward_dir))
    first_archives = dict(
        collect_rows(
            acquisition.acquire(spark, server, str(tmp_path), [2023], 3).listings.drop(
                "year"
            )
        )
    )
    assert set(first_archives) == {"a/2023/", "b/2023/"} and len(server.files) == 3
    assert read_zip_members(tmp_path / first_archives["b/2023/"]) == {}
    with zipfile.ZipFile(tmp_path / first_archives["a/2023/"]) as archive:
        assert {entry.compress_type for entry in archive.infolist()} == {
            zipfile.ZIP_STORED
        }

    second_archives = dict(
        collect_rows(
            acquisition.acquire(spark, server, str(tmp_path), [2023], 3).listings.drop(
                "year"
            )
        )
    )
    assert second_archives == {
        url: name.replace("_1_data", "_2_data") for url, name in first_archives.items()
    }
    assert {path.name for path in tmp_path.iterdir() if path.is_file()} == {
        *first_archives.values(),
        *second_archives.values(),
    }


def test_listings_get_distinct_shards_on_hash_collision(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(acquisition, "SHARD_SLOTS", 1)
    server = load_recorded_server(spark, awkward_dir)
    single_listing_server = type(server)(
        server.listing_responses.filter("url = 'b/2023/'"), server.file_responses
    )
    acquisition.acquire(spark, single_listing_server, str(tmp_path))
    archive_names = dict(
        collect_rows(
            acquisition.acquire(spark, server, str(tmp_path), [2023]).listings.drop(
                "year"
            )
        )
    )
    assert archive_names == {
        "b/2023/": "2023_0_2_data.zip",
        "a/2023/": "2023_1_2_data.zip",
    }


def test_resumed_mirror_writes_only_missing_archives(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    settings = {"sample_size": None, "resume": True, "files_per_wave": 100}
    failing_server = SpyServer(load_recorded_server(spark, input_dir), waves=1)
    with pytest.raises(ConnectionError):
        acquisition.acquire(spark, failing_server, str(tmp_path), **settings)
    archive_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("*.zip")}
    assert 0 < len(archive_mtimes) < len(failing_server.pages)

    resumed_server = SpyServer(failing_server.server)
    assert_same_rows(
        acquisition.acquire(spark, resumed_server, str(tmp_path), **settings).members(),
        expected_mirror_members(input_dir),
    )
    assert not resumed_server.pages and not set(resumed_server.files) & set(
        failing_server.files
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in archive_mtimes.items()
    )


def test_restart_after_acquisition_skips_downloads(spark, awkward_dir, tmp_path):
    server = load_recorded_server(spark, awkward_dir)
    downloads_dir = str(tmp_path / "down loads")
    acquisition.acquire(spark, server, downloads_dir, sample_size=None)
    spy_server = SpyServer(server)
    heatmap_df = listings_to_heatmap(
        spark, spy_server, downloads_dir, str(tmp_path / "results"), range(2023, 2024)
    )
    assert not spy_server.pages and not spy_server.files
    archives_2023 = [
        archive
        for archive in brute_force.expected_mirror_archives(awkward_dir)
        if archive["year"] == 2023
    ]
    assert_same_rows(heatmap_df.drop("months"), brute_force.heatmap(archives_2023))


def test_live_acquisition_over_file_urls(spark, tmp_path):
    site_dir = tmp_path / "site" / "2022"
    site_dir.mkdir(parents=True)
    # file:// URLs have no index page, so the file "page-" is the listing and each href is appended to its name.
    (site_dir / "page-").write_text(
        '<a href="A.csv"></a><a href="é b.csv"></a>', "utf-8"
    )
    (site_dir / "page-A.csv").write_bytes(b"first")
    (site_dir / "page-é b.csv").write_bytes(b"\xff\x00")
    server = HttpServer(
        spark, [f"file://{tmp_path}/site/{{year}}/page-"], concurrency=2
    )
    acquisition.acquire(spark, server, str(tmp_path / "downloads"), [2022])
    (archive,) = (tmp_path / "downloads").glob("2022_*_1_data.zip")
    assert read_zip_members(archive) == {"A.csv": b"first", "é b.csv": b"\xff\x00"}


def test_live_request_retries_once_only_on_timeout_or_connection_error(
    spark, tmp_path, tmp_path_factory
):
    def fake_transport(url: str, timeout: float) -> tuple[int, bytes]:
        log = Path(tmp_path, url)
        log.write_text(f"{log.read_text() if log.exists() else ''}{timeout} ")
        if url == "down":
            raise ConnectionRefusedError
        if url == "silent" or (url == "slow" and log.read_text() == "30 "):
            raise TimeoutError
        return (404, b"") if url == "gone" else (200, b"ok")

    server = HttpServer(spark, concurrency=2, transport=fake_transport)
    urls_df = spark.createDataFrame(
        [(url,) for url in ("fine", "fine", "slow", "silent", "gone")],
        "file_url string",
    )
    store = DownloadStore(str(tmp_path_factory.mktemp("bodies")))
    responses_df = server.fetch_files(urls_df, store)
    expected = [
        ("fine", 2, False, 200, b"ok"),
        ("slow", 1, True, 200, b"ok"),
        ("silent", 1, True, None, None),
        ("gone", 1, False, 404, None),
    ]
    response_rows = collect_rows(
        responses_df.filter("error IS NULL").select(
            "file_url", "links", "retried", "status", "file"
        )
    )
    assert_same_rows(
        [
            (*metadata, file and read_stored_bytes(file))
            for *metadata, file in response_rows
        ],
        expected,
    )
    assert responses_df.count() == 4
    request_logs = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert request_logs == {
        "fine": "30 ",
        "slow": "30 30 ",
        "silent": "30 30 ",
        "gone": "30 ",
    }
    (failed_response,) = server.fetch_files(
        spark.createDataFrame([("down",)], "file_url string"), store
    ).collect()
    assert (failed_response.retried, failed_response.status, failed_response.error) == (
        True,
        None,
        "ConnectionRefusedError()",
    )


def test_previous_sample_is_not_reused_as_full_mirror(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    downloads_dir = str(tmp_path / "downloads")
    acquisition.acquire(spark, load_recorded_server(spark, input_dir), downloads_dir)
    heatmap_df = listings_to_heatmap(
        spark,
        load_recorded_server(spark, input_dir),
        downloads_dir,
        str(tmp_path / "results"),
    )
    assert_same_rows(
        heatmap_df.drop("months"),
        brute_force.heatmap(brute_force.expected_mirror_archives(input_dir)),
    )
    spy_server = SpyServer(load_recorded_server(spark, input_dir))
    resumed_result = acquisition.acquire(
        spark, spy_server, downloads_dir, sample_size=None, resume=True
    )
    assert_same_rows(resumed_result.members(), expected_mirror_members(input_dir))
    assert not spy_server.pages and not spy_server.files


def test_recorded_response_lookup_avoids_shuffle(spark, awkward_dir, capsys):
    load_recorded_server(spark, awkward_dir).responses(
        queries.resolve_links(spark, awkward_dir)
    ).explain()
    assert not re.search(r"\bExchange|Sort", capsys.readouterr().out)


def test_connection_reset_blocks_only_affected_archive(spark, tmp_path):
    def fake_transport(url: str, timeout: float) -> tuple[int, bytes]:
        if url == "2023/B.csv" and not (tmp_path / "mended").exists():
            raise ConnectionResetError
        return 200, b'<a href="A.csv"><a href="B.csv">'

    server = HttpServer(spark, ["{year}/"], concurrency=2, transport=fake_transport)
    downloads_dir = tmp_path / "downloads"
    result = acquisition.acquire(spark, server, str(downloads_dir), [2022, 2023])
    assert [path.name[:4] for path in downloads_dir.glob("*.zip")] == ["2022"]
    with pytest.raises(ConnectionError, match="2023/B.csv"):
        result.require_complete()
    acquisition.fetch_files(server, result.links, str(tmp_path / "files"))
    assert collect_rows(read_results(spark, f"{tmp_path}/files/failed")) == [
        ("2023/B.csv", None, "unanswered")
    ]

    (tmp_path / "mended").touch()
    acquisition.acquire(
        spark, server, str(downloads_dir), [2022, 2023], resume=True
    ).require_complete()
    assert [len(read_zip_members(path)) for path in downloads_dir.glob("*.zip")] == [
        2,
        2,
    ]


def test_packing_one_year_preserves_other_years(spark, awkward_dir, tmp_path):
    server = load_recorded_server(spark, awkward_dir)
    links_df = queries.resolve_links(spark, awkward_dir)
    for year in (2022, 2023):
        acquisition.pack_by_year(
            server, links_df.filter(f"year = {year}"), str(tmp_path), 1
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "2022_0_1_data.zip",
        "2023_0_2_data.zip",
    ]
