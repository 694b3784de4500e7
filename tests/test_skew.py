import pytest

from thermatlas import skew


def explain_join(spark, right_df, capsys) -> str:
    spark.range(100).join(skew.broadcast_if_small(right_df), "id").explain()
    return capsys.readouterr().out


def test_measure_size_counts_bytes_of_variable_width_columns_only(spark):
    df = spark.range(3).selectExpr(
        "id", "if(id = 0, NULL, 'éa') AS text", "X'00FF' AS body"
    )
    assert skew.measure_size(df) == (3, 12)
    assert skew.measure_size(df.limit(0)) == (0, 0)


@pytest.mark.parametrize(
    "value",
    ["repeat('x', {})", "array(repeat('x', {}))", "struct(id, repeat('x', {}))"],
)
def test_skips_broadcast_above_byte_threshold(spark, monkeypatch, capsys, value):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    small_df, large_df = (
        spark.range(3).selectExpr("id", f"{value.format(length)} AS value")
        for length in (10, 400)
    )
    assert "BroadcastHashJoin" in explain_join(spark, small_df, capsys)
    assert "SortMergeJoin" in explain_join(spark, large_df, capsys)


def test_skips_broadcast_above_row_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 2)
    assert "SortMergeJoin" in explain_join(spark, spark.range(3), capsys)


@pytest.mark.parametrize("filter_words", [skew.BROADCAST_ROWS, 4])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", filter_words)
    split_dfs = skew.split_by_bloom_filter(
        spark.range(1000), spark.range(0, 1000, 10), ["id"]
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert unmatched_ids and set(candidate_ids) >= set(range(0, 1000, 10))
