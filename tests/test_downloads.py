"""Test live downloads using a fake HTTP transport that logs each file request to a directory."""

import hashlib
import io
import json
import os
import time
import tracemalloc
import uuid
from collections import Counter, defaultdict
from datetime import datetime
from http.client import HTTPResponse, IncompleteRead
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_rows,
    read_stored_bytes,
    read_table_rows,
    read_zip_members,
)
from thermatlas.plans.acquisition import acquire
from thermatlas.plans.mirror import FileMirror
from thermatlas.queries.acquisition import sync_file_mirror
from thermatlas.queries.inputs import load_recorded_server
from thermatlas.sources import servers
from thermatlas.sources.downloads import DownloadStore
from thermatlas.sources.servers import HttpServer, RecordedServer


@pytest.fixture
def site(tmp_path) -> SimpleNamespace:
    """Fake a site whose index pages link to ``names``. Each file's body is its URL; ``faults`` injects failures."""
    (log_dir := tmp_path / "log").mkdir()
    config_path = tmp_path / "site.json"
    seen_logs = set()

    def transport(url: str, timeout: float) -> tuple[int, bytes]:
        start_time = time.time()
        config = json.loads(config_path.read_text())
        if url.endswith("/"):
            return (
                200,
                "".join(f'<a href="{name}.csv">' for name in config["names"]).encode(),
            )
        time.sleep(config["seconds"])
        (log_dir / uuid.uuid4().hex).write_text(
            json.dumps(
                [url, start_time, time.time(), TaskContext.get().taskAttemptId()]
            )
        )
        fault = config["faults"].get(url, 200)
        if fault == "crash":
            os._exit(1)
        if fault in ("reset", "silence"):
            raise ConnectionResetError if fault == "reset" else TimeoutError
        return fault, url.encode()

    def serve(names, faults=None, seconds=0) -> None:
        config_path.write_text(
            json.dumps(
                {"names": list(names), "faults": faults or {}, "seconds": seconds}
            )
        )

    def read_new_requests() -> list[list]:
        new_logs = set(log_dir.iterdir()) - seen_logs
        seen_logs.update(new_logs)
        return [json.loads(text) for path in new_logs if (text := path.read_text())]

    def count_new_requests() -> Counter:
        return Counter(url for url, *_ in read_new_requests())

    return SimpleNamespace(
        transport=transport,
        serve=serve,
        new_requests=read_new_requests,
        requested=count_new_requests,
    )


def read_staged_downloads(download_dir: Path) -> list[bytes]:
    return sorted(
        path.read_bytes() for path in download_dir.glob("_downloads/*/*/*.csv")
    )


def test_resume_refetches_only_the_url_with_a_connection_reset(spark, tmp_path, site):
    server = HttpServer(spark, ["{year}/"], 4, transport=site.transport)
    download_dir = tmp_path / "downloads"
    site.serve(range(12), {"2023/5.csv": "reset", "2023/6.csv": 404})
    acquire(spark, server, str(download_dir), [2022, 2023], None)
    assert site.requested().total() == 25 and [
        path.name[:4] for path in download_dir.glob("*.zip")
    ] == ["2022"]
    assert read_staged_downloads(download_dir) == sorted(
        f"2023/{n}.csv".encode() for n in range(12) if n not in (5, 6)
    )

    site.serve(range(12))
    acquire(
        spark, server, str(download_dir), [2022, 2023], None, resume=True
    ).require_complete()
    assert site.requested() == {"2023/5.csv": 1}
    expected = {f"{n}.csv": f"2023/{n}.csv".encode() for n in range(12) if n != 6}
    assert read_zip_members(next(download_dir.glob("2023_*.zip"))) == expected

    # A new plan does not reuse earlier downloads, and a completed run cleans up its own staged files.
    previously_staged = read_staged_downloads(download_dir)
    acquire(spark, server, str(download_dir), [2023], None)
    assert (
        site.requested().total() == 12
        and read_staged_downloads(download_dir) == previously_staged
    )


def test_resume_after_worker_crash_repeats_only_the_in_flight_request(
    spark, tmp_path, site
):
    server = HttpServer(spark, ["{year}/"], 1, transport=site.transport)
    download_dir = tmp_path / "downloads"
    site.serve(range(40), {"2022/17.csv": "crash"})
    with pytest.raises(Exception, match="Python worker exited"):
        acquire(spark, server, str(download_dir), [2022], None)
    initial_requests = site.requested()
    assert len(initial_requests) > 1 and not list(download_dir.glob("*.zip"))

    site.serve(range(40))
    assert (
        acquire(spark, server, str(download_dir), [2022], None, resume=True)
        .members()
        .count()
        == 40
    )
    assert initial_requests + site.requested() == {
        f"2022/{n}.csv": 1 + (n == 17) for n in range(40)
    }


@pytest.mark.parametrize(
    "concurrency, files_per_task, tasks",
    [(3, 4, range(10, 13)), (24, 1000, range(1, 9))],
)
def test_concurrency_limit_is_independent_of_task_count(
    spark, tmp_path, site, monkeypatch, concurrency, files_per_task, tasks
):
    monkeypatch.setattr(servers, "core_count", lambda df: 4)
    site.serve([], seconds=0.005 * concurrency)
    server = HttpServer(
        spark,
        concurrency=concurrency,
        transport=site.transport,
        files_per_task=files_per_task,
    )
    urls_df = spark.range(48).selectExpr("string(id) AS file_url")
    store = DownloadStore(str(tmp_path / "bodies"))
    responses = collect_rows(
        server.fetch_files(urls_df, store).select("file_url", "file")
    )
    assert {url: read_stored_bytes(file) for url, file in responses} == {
        str(n): str(n).encode() for n in range(48)
    }

    requests = site.new_requests()
    peak_concurrency = max(
        sum(start <= ts < end for _, start, end, _ in requests)
        for _, ts, *_ in requests
    )
    assert len(requests) == 48 and concurrency // 4 <= peak_concurrency <= concurrency
    assert len({task_id for *_, task_id in requests}) in tasks
    assert (
        server.fetch_files(urls_df.limit(9), store).count() == 9
        and not site.requested()
    )


def test_downloads_stream_to_storage_and_discard_truncated_bodies(spark, tmp_path):
    size_mib, chunk = 64, bytes(range(256)) * 4096

    def transport(url: str, timeout: float):
        def stream_body():
            tracemalloc.start()
            for chunk_index in range(size_mib):
                if url == "cut" and chunk_index == 3:
                    tracemalloc.stop()
                    raise IncompleteRead(b"")
                yield bytes(bytearray(chunk))
            (tmp_path / "peak").write_text(str(tracemalloc.get_traced_memory()[1]))
            tracemalloc.stop()

        return 200, stream_body()

    urls_df = spark.createDataFrame([("cut",), ("whole",)], "file_url string")
    download_dir = tmp_path / "bodies"
    server = HttpServer(spark, concurrency=1, transport=transport)
    truncated, complete = sorted(
        server.fetch_files(urls_df, DownloadStore(str(download_dir))).collect()
    )
    assert (complete.size, complete.md5) == (
        size_mib << 20,
        hashlib.md5(chunk * size_mib).hexdigest(),
    )
    assert int((tmp_path / "peak").read_text()) < 8 << 20
    assert (truncated.retried, truncated.status, truncated.file) == (
        True,
        None,
        None,
    ) and "IncompleteRead" in truncated.error
    assert sorted(path.name.partition("_")[2] for path in download_dir.glob("*/*")) == [
        "whole",
        "whole.json",
    ]


def test_incomplete_reads_are_reported_and_storage_errors_propagate(
    tmp_path, monkeypatch
):
    def fake_urlopen(url: str, timeout: float) -> HTTPResponse:
        raw_response = io.BytesIO(
            b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n" + url.encode()
        )
        response = HTTPResponse(SimpleNamespace(makefile=lambda mode: raw_response))
        response.begin()
        return response

    monkeypatch.setattr(servers, "urlopen", fake_urlopen)
    record_response = DownloadStore(str(tmp_path)).record
    assert (
        "IncompleteRead"
        in servers._request_with_retry("half", servers.http_get, 1, record_response)[
            "error"
        ]
    )
    assert (
        servers._request_with_retry("all-of-it", servers.http_get, 1, record_response)[
            "size"
        ]
        == 9
    )
    (tmp_path / "file").touch()
    with pytest.raises(OSError):
        servers._request_with_retry(
            "all-of-it",
            servers.http_get,
            1,
            DownloadStore(str(tmp_path / "file")).record,
        )


def replay_syncs(tables: str) -> list[tuple]:
    """Compute the expected mirror inventory by replaying each sync's requests sequentially."""
    responses_by_url = defaultdict(list)
    state_by_url = defaultdict(lambda: {"syncs": 0, "requests": 0, "stored": None})
    for row in sorted(
        read_table_rows(tables, "file_responses"),
        key=lambda row: row["response_id"],
        reverse=True,
    ):
        responses_by_url[row["file_url"]].append((row["status"], row["content"] or b""))

    def extract_file_urls(page: dict) -> set[str]:
        return {
            page["url"] + href
            for _, href in brute_force.extract_csv_links(page["html"])
        }

    for page in brute_force.successful_fetches(tables):
        for url, state in ((url, state_by_url[url]) for url in extract_file_urls(page)):
            state["syncs"] += 1
            for _ in range(0 if state["stored"] else 2):
                state["requests"] += 1
                state["status"], body = (
                    responses_by_url[url].pop()
                    if responses_by_url[url]
                    else (None, None)
                )
                if state["status"] == 200:
                    state["stored"] = (
                        page["listing_id"],
                        len(body),
                        brute_force.md5(body),
                    )
                if state["status"] is not None:
                    break
    listed_urls = set().union(
        *map(extract_file_urls, brute_force.current_listings(tables).values())
    )
    return [
        (
            url,
            state["syncs"],
            state["requests"],
            state["status"],
            *(state["stored"] or [None] * 3),
            url in listed_urls,
        )
        for url, state in state_by_url.items()
    ]


def test_sync_file_mirror(spark, tables):
    assert_same_rows(sync_file_mirror(spark, tables), replay_syncs(tables))


def test_interrupted_incremental_sync_matches_full_replay(
    spark, tmp_path, stop_at_commit
):
    rng, pages = Random(2), []
    for listing_id in range(12):
        url, prefix = rng.choice([("a/", "b/"), ("a/b/", "")])
        html = "".join(
            f'<a href="{prefix}{n}.csv">' for n in rng.choices(range(150), k=70)
        )
        fetched_at, status = datetime(2024, 1, rng.randint(1, 6)), rng.choice(
            [200, 200, 200, 500]
        )
        pages.append(
            dict(
                listing_id=listing_id,
                year=2022,
                url=url,
                fetched_at=fetched_at,
                status=status,
                html=html,
            )
        )
    statuses = rng.choices([None, 503, 206, 200], [6, 2, 1, 1], k=900)
    names = rng.choices(range(140), k=900)
    responses = [
        dict(
            response_id=n,
            file_url=f"a/b/{name}.csv",
            status=status,
            content=b"%d" % n if n % 5 else None,
        )
        for n, (status, name) in enumerate(zip(statuses, names))
    ]
    append_parquet_file(tmp_path, "listing_responses", pages)
    append_parquet_file(tmp_path, "file_responses", responses)

    server = load_recorded_server(spark, str(tmp_path))
    mirror_dir = str(tmp_path / "mirror")
    partial_server = RecordedServer(
        server.listing_responses.filter("fetched_at < '2024-01-04'"),
        server.file_responses,
    )
    with stop_at_commit("ledger"), pytest.raises(InterruptedError):
        FileMirror(spark, mirror_dir).sync(partial_server)
    for _ in range(2):
        FileMirror(spark, mirror_dir).sync(server, [2022])
    assert_same_rows(
        FileMirror(spark, mirror_dir).inventory().drop("file"),
        replay_syncs(str(tmp_path)),
    )


def test_live_sync_requests_only_missing_files(spark, tmp_path, site, stop_at_commit):
    server = HttpServer(spark, ["{year}/"], 2, transport=site.transport)
    mirror = FileMirror(spark, f"{tmp_path}/mirror")
    site.serve("ABC", {"2022/B.csv": 503, "2022/C.csv": "silence"})
    mirror.sync(server, [2022])
    assert site.requested() == {"2022/A.csv": 1, "2022/B.csv": 1, "2022/C.csv": 2}

    site.serve("BD")
    with stop_at_commit("ledger"), pytest.raises(InterruptedError):
        mirror.sync(server, [2022])
    mirror.sync(server, [2022])
    assert site.requested() == {"2022/B.csv": 1, "2022/D.csv": 1}
    expected = [
        ("A", 1, 1, 200, 10, False),
        ("B", 3, 2, 200, 10, True),
        ("C", 1, 2, None, None, False),
    ]
    inventory_df = mirror.inventory().selectExpr(
        "substr(file_url, 6, 1)", "syncs", "requests", "status", "size", "listed"
    )
    assert_same_rows(inventory_df, [*expected, ("D", 2, 1, 200, 10, True)])
