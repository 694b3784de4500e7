"""Naive Python reference implementations of logic SQL cannot express: HTML parsing, zip reading and derived results."""

import csv
import hashlib
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from html.parser import HTMLParser
from statistics import fmean

from tests.support import read_table_rows
from thermatlas.schema import COLUMNS, TEMPERATURE


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def parse_number(cell: str | None) -> float | None:
    if not cell or set(cell) - set("0123456789+-.eE \t\n\v\f\r"):
        return None
    try:
        return float(cell) if math.isfinite(float(cell)) else None
    except ValueError:
        return None


def is_valid_timestamp(text: str | None) -> bool:
    try:
        return datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%S").isoformat() == text
    except ValueError:
        return False


def reports(folder: str) -> list[dict]:
    return [
        row
        for row in read_table_rows(folder, "observations")
        if row["LATITUDE"] != "LATITUDE" and is_valid_timestamp(row["DATE"])
    ]


def classify(line: str) -> tuple[str, dict | None]:
    if not line.strip(" \t"):
        return "blank", None
    if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),){125}', line + ","):
        return "malformed", None
    # The csv module treats a carriage return as a line terminator, so temporarily replace it with a lone surrogate.
    cells = [
        cell.replace("\ud800", "\r") or None
        for cell in next(csv.reader([line.replace("\r", "\ud800")]))
    ]
    row = dict(zip(COLUMNS, cells))
    return (
        "header"
        if row["LATITUDE"] == "LATITUDE"
        else "report" if is_valid_timestamp(row["DATE"]) else "bad_date"
    ), row


def split_lines(content: bytes) -> list[str]:
    return re.split("\r?\n", content.decode("utf-8", "replace"))


def parse_reports(content: bytes) -> list[dict]:
    return [
        row for kind, row in map(classify, split_lines(content)) if kind == "report"
    ]


def bad_line_count(content: bytes) -> int:
    return sum(
        kind in ("malformed", "bad_date")
        for kind, _ in map(classify, split_lines(content))
    )


def extract_hrefs(html: str | None) -> list[str]:
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            hrefs.extend(
                [
                    value or ""
                    for name, value in attributes
                    if tag == "a" and name == "href"
                ][:1]
            )

    AnchorParser().feed(html or "")
    return hrefs


def extract_csv_links(html: str | None) -> list[tuple[int, str]]:
    return [
        (pos, href)
        for pos, href in enumerate(extract_hrefs(html))
        if href.endswith(".csv")
    ]


def successful_fetches(folder: str) -> list[dict]:
    fetches = [
        row
        for row in read_table_rows(folder, "listing_responses")
        if row["status"] == 200
    ]
    return sorted(fetches, key=lambda row: (row["fetched_at"], row["listing_id"]))


def current_listings(folder: str) -> dict[str, dict]:
    return {row["url"]: row for row in successful_fetches(folder)}


def resolve_responses(folder: str) -> dict[str, tuple[bool, int | None, bytes]]:
    """Map each URL to whether its request was retried, and to the status and body of the resulting response."""
    attempts_by_url = defaultdict(list)
    for row in sorted(
        read_table_rows(folder, "file_responses"), key=lambda row: row["response_id"]
    ):
        attempts_by_url[row["file_url"]].append(row)
    result = defaultdict(lambda: (False, None, b""))
    for url, attempts in attempts_by_url.items():
        retried = attempts[0]["status"] is None
        response = attempts[:2][-1] if retried else attempts[0]
        result[url] = (retried, response["status"], response["content"] or b"")
    return result


def expected_mirror_archives(folder: str) -> list[dict]:
    """Return the archives expected from mirroring the server, each with its members and their source URLs."""
    responses, result = resolve_responses(folder), []
    for url, listing in current_listings(folder).items():
        file_urls = [url + href for _, href in extract_csv_links(listing["html"])]
        sources = {
            file_url.split("/")[-1]: file_url
            for file_url in file_urls
            if responses[file_url][1] == 200
        }
        members = {name: responses[source][2] for name, source in sources.items()}
        result.append(
            {
                "url": url,
                "year": listing["year"],
                "members": members,
                "sources": sources,
            }
        )
    return result


def archives(folder: str) -> list[dict]:
    """Return archive rows in ascending precedence, with parsed file name fields and, if readable, their members."""
    rows = read_table_rows(folder, "zip_archives")
    for row in rows:
        name_match = re.fullmatch(
            r"([0-9]{4})_([0-9]{1,9})_([0-9]{1,9})_data\.zip", row["file_name"]
        )
        row["year"], row["shard"], row["version"] = (
            map(int, name_match.groups()) if name_match else (None,) * 3
        )
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            row["members"] = {
                entry.filename: archive.read(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            }
        except zipfile.BadZipFile:
            row["members"] = None
    return sorted(rows, key=lambda row: (row["version"] or 0, row["archive_id"]))


def usable_archives(folder: str) -> list[dict]:
    return [
        row
        for row in archives(folder)
        if row["version"] is not None and row["members"] is not None
    ]


def current_archives(folder: str) -> dict[tuple, dict]:
    return {(row["year"], row["shard"]): row for row in usable_archives(folder)}


def csv_members(archive: dict) -> dict[str, bytes]:
    return {
        name: content
        for name, content in archive["members"].items()
        if name.endswith(".csv")
    }


def group_monthly_values(
    active_archives: Iterable[dict], measure: str = TEMPERATURE
) -> dict[tuple, dict[str, list[float]]]:
    """Group the numeric values of ``measure`` by archive year and location, then by month."""
    result = defaultdict(lambda: defaultdict(list))
    for archive in active_archives:
        for row in (
            row
            for content in csv_members(archive).values()
            for row in parse_reports(content)
        ):
            month_values = result[archive["year"], row["LATITUDE"], row["LONGITUDE"]][
                row["DATE"][:7]
            ]
            month_values.extend(
                value for value in [parse_number(row[measure])] if value is not None
            )
    return result


def mean(values: Iterable[float | None]) -> float | None:
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


def refreshed_results(active_archives: Iterable[dict]) -> list[tuple]:
    return [
        (*key, month, len(values), mean(values), mean(map(mean, months.values())))
        for key, months in group_monthly_values(active_archives).items()
        for month, values in months.items()
    ]


def heatmap(active_archives: Iterable[dict], measure: str = TEMPERATURE) -> list[tuple]:
    means = {
        key: mean(map(mean, months.values()))
        for key, months in group_monthly_values(active_archives, measure).items()
    }
    plottable = {
        key: value
        for key, value in means.items()
        if None not in (value, parse_number(key[1]), parse_number(key[2]))
    }
    rows, field = [], measure[len("Hourly") :]
    for (year, lat, lon), value in plottable.items():
        year_values = [other for key, other in plottable.items() if key[0] == year]
        low, high = min(year_values), max(year_values)
        norm = (value - low) / (high - low) if high > low else 0.0
        point = (
            parse_number(lon),
            parse_number(lat),
            value,
            low,
            high,
            norm,
            min(int(256 * norm), 255),
        )
        rows.append((year, lat, lon, field, f"{field} Heatmap", *point))
    return rows
