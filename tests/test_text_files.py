import random
import re

import pytest

from tests import brute_force
from tests.support import assert_same_rows, collect_rows
from thermatlas.sources import listing, text_files
from thermatlas.sources.text_files import scan_lines


def test_line_numbers_are_consecutive_across_splits(
    spark, tmp_path, monkeypatch, spark_setting
):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", 100)
    spark_setting("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "2022").mkdir()
    (tmp_path / "2022" / "long.csv").write_text(
        "".join(f"line {n}\r\n" for n in range(1, 2001))
    )
    (tmp_path / "short.csv").write_bytes(b"a\r\n\nb\rc\n\xe9")
    (tmp_path / "notes.txt").write_text("not a station file")
    lines_df = scan_lines(spark, str(tmp_path))
    expected = [("long.csv", n, f"line {n}") for n in range(1, 2001)]
    expected += [
        ("short.csv", n, line)
        for n, line in enumerate(["a", "", "b\rc", "\ufffd"], start=1)
    ]
    assert_same_rows(
        lines_df.selectExpr("substring_index(file_path, '/', -1)", "line_no", "line"),
        expected,
    )
    assert collect_rows(lines_df.filter("line = 'line 1500'").select("line_no")) == [
        (1500,)
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 1 << 20])
def test_scan_is_independent_of_split_size_and_file_name(
    spark, tmp_path, monkeypatch, spark_setting, split_bytes
):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", split_bytes)
    monkeypatch.setattr(text_files, "PIECE_BYTES", split_bytes)
    spark_setting("spark.sql.files.maxPartitionBytes", str(split_bytes))
    lines = ['\ufeff"marked"', "", "a line much longer than a slice é", "", "last\r"]
    for name in ("_B.csv", ".C.csv", "a b%20.csv"):
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    (tmp_path / "empty.csv").touch()
    assert_same_rows(
        scan_lines(spark, str(tmp_path)).select("line_no", "line"),
        list(enumerate(lines, start=1)) * 3,
    )


# A file that is split is always longer than a byte order mark.
@pytest.mark.parametrize("whole_file_bytes", [3, 1 << 20])
def test_spark_and_python_readers_match_and_read_each_file_once(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    # Synthetic data with random line endings and invalid UTF-8.
    fragments = b"a \n \r \r\n \xef\xbb\xbf \xc3\xa9 \xc3 \xe2\x82 \xf0\x9f\x98 \xed\xa0\x80 \x80 \0".split(
        b" "
    )
    rng = random.Random(5)
    root = tmp_path / "_in [1] {a,b}*"
    expected = []
    for folder in (
        "",
        "year=1",
        "_old",
        ".git",
        "_k=v",
        "_metadata",
        "x._COPYING_",
        "a+b é/deep/_er",
        "d.csv",
        "a:b",
    ):
        (root / folder).mkdir(parents=True, exist_ok=True)
        for name in (
            "A.csv",
            "_B.csv",
            ".C.csv",
            "_k=v.csv",
            "_metadata.csv",
            "100% [x]+#?.csv",
            "12:30.gz.csv",
        ):
            (file := root / folder / name).write_bytes(
                content := b"".join(rng.choices(fragments, k=rng.randint(1, 12)))
            )
            lines = brute_force.split_lines(content)[
                : -1 if content.endswith(b"\n") else None
            ]
            expected += [
                (f"file:{file}", file.stat().st_mtime_ns // 10**6, *line)
                for line in enumerate(lines, 1)
            ]
    lines_df = scan_lines(spark, str(root))
    assert_same_rows(
        lines_df.selectExpr(
            "file_path", "unix_millis(delivered_at)", "line_no", "line"
        ),
        expected,
    )


def test_regular_files_use_single_scan_without_python_or_shuffle(
    spark, tmp_path, capsys
):
    (tmp_path / "A.csv").write_text("a\nb\n")
    scan_lines(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1 and not re.search(
        "Arrow|Python|Exchange|ExistingRDD", plan
    )


def test_recursive_listing_is_distributed_and_missing_directory_raises(spark, tmp_path):
    paths = [
        tmp_path / f"{a}" / f"{b}" / f"_{c}"
        for a in range(4)
        for b in range(5)
        for c in range(3)
    ]
    for path in paths:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    files_df = listing.list_files(spark, str(tmp_path), recursive=True)
    assert_same_rows(
        files_df.select("path", "size"), [(f"file:{path}", 0) for path in paths]
    )
    assert len(set(collect_rows(files_df.selectExpr("spark_partition_id()")))) > 1
    assert (
        listing.list_files(spark, str(tmp_path)).isEmpty()
        and scan_lines(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        scan_lines(spark, str(tmp_path / "absent"))
