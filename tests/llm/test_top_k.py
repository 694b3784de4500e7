from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.llm.support import INVALID_VECTORS, make_embeddings_df, quantize_vectors
from tests.support import assert_same_rows
from thermatlas.llm import queries, top_k
from thermatlas.llm.top_k import top_k_search


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int, scale: int = 256
) -> list[tuple]:
    candidates = [row for row in quantize_vectors(rows, scale) if row[0] is not None]
    min_query_by_id = dict(
        sorted(
            (row for row in quantize_vectors(query_rows, scale) if row[0] is not None),
            reverse=True,
        )
    )
    result = []
    for query_id, query in min_query_by_id.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        result += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], start=1)
        ]
    return result


def random_rows(num_rows: int, dim: int, seed: int = 0) -> list[tuple]:
    return list(
        enumerate(np.random.default_rng(seed).normal(0, 0.2, (num_rows, dim)).tolist())
    )


def test_nearest_embeddings_match_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("embeddings", pq.read_table(f"{sample_dir}/embeddings.parquet"))
        expected = conn.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert expected
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("lists, k", [(1, 3), (4, 5), (7, 1)])
def test_handles_edge_case_rows_ties_and_heavily_duplicated_vector(spark, lists, k):
    rows = random_rows(300, 12)
    rows += [(1000 + n, rows[0][1]) for n in range(150)] + [
        (2000 + n, [0.0] * 12) for n in range(20)
    ]
    rows += [
        *INVALID_VECTORS,
        (None, [9.0] * 12),
        (-50, []),
        (-3, [0.9]),
        (1 << 60, [0.01] * 5000),
    ]
    rows += [rows[7], rows[7], (10, rows[11][1])]
    query_rows = [row for row in rows if row[0] is None or row[0] % 10 in (0, 6, 7)]
    result_df = top_k_search(
        make_embeddings_df(spark, rows).repartition(3),
        make_embeddings_df(spark, query_rows),
        k,
        lists=lists,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, query_rows, k))


def test_handles_multiple_query_batches_and_negative_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "ROUND_BYTES", 1000)
    rows = [(n, [abs(x) + 0.01 for x in vector]) for n, vector in random_rows(400, 8)]
    query_rows = [(n + 390, [-x for x in vector]) for n, vector in rows[:30]]
    expected = brute_force_top_k(rows, query_rows, 5)
    assert max(score for *_, score in expected) < 0
    assert_same_rows(
        top_k_search(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, query_rows)
        ),
        expected,
    )


def test_handles_fewer_than_k_candidates_and_empty_tables(spark):
    rows = random_rows(3, 4)
    empty_df = make_embeddings_df(spark, [])
    assert_same_rows(
        top_k_search(make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)),
        brute_force_top_k(rows, rows, 5),
    )
    assert top_k_search(empty_df, make_embeddings_df(spark, rows)).isEmpty()
    assert top_k_search(make_embeddings_df(spark, rows), empty_df).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_scores_are_exact_beyond_double_precision_and_raise_on_integer_overflow(spark):
    rows = [(n, [float((1 << 28) + 1), float(n)]) for n in range(8)]
    result_df = top_k_search(
        make_embeddings_df(spark, rows),
        make_embeddings_df(spark, rows[1:2]),
        2,
        scale=1,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[1:2], 2, scale=1))
    with pytest.raises(PythonException, match="smaller scale"):
        top_k_search(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows), scale=256
        )


@pytest.mark.parametrize("near_copies", [0, 6000])
def test_threshold_prunes_most_entries(near_copies):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-100, 100, (18_000, 32))
    matrix[:near_copies] = matrix[0] * (np.arange(32) % 4 > 0) + rng.integers(
        -1, 2, (near_copies, 32)
    )
    batches = [
        pa.record_batch(
            {
                "vec_id": np.arange(len(matrix)),
                "embedding": matrix.astype(float).tolist(),
            }
        )
    ]
    query_ids = np.arange(0, len(matrix), 90)
    search = top_k._Search(5, 1, 4)
    query_broadcast = SimpleNamespace(
        value=top_k._QueryBatch(query_ids, matrix[query_ids])
    )

    (candidates,) = search.nominate(query_broadcast, batches)
    thresholds = top_k._TopKThresholds(
        *(candidates[name].to_numpy()[4::5] for name in ("score", "vec_id"))
    )
    entries = pa.Table.from_batches(
        search.collect(query_broadcast, SimpleNamespace(value=thresholds), batches)
    )
    assert (
        0
        < entries["vector"].null_count
        < len(entries)
        < 0.003 * len(query_ids) * len(matrix)
    )
