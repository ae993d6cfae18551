import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardloom.llm.approximate_search import approximate_top_k, tune_lsh_parameters
from cardloom.llm.exact_search import ApproximationFile, exact_top_k
from cardloom.llm.queries import exact_search
from cardloom.llm.stable_hashing import perturbations
from cardloom.llm.vectors import compute_recall, whole_products
from tests.support import to_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    *(
        [*[1.0] * 7, invalid]
        for invalid in (None, float("nan"), float("inf"), float("-inf"))
    ),
]


def table(session, vectors: np.ndarray):
    rows = [
        *enumerate(vectors.tolist()),
        *((-10 * index, invalid) for index, invalid in enumerate(INVALID_VECTORS, 1)),
    ]
    rows += [(None, [9.0] * 8), *rows[:1]]
    return session.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumn("score", F.lit("own"))


def brute_force_search(
    vectors: np.ndarray, query_ids, k: int, candidates=None
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: float(vectors[vec_id] @ vectors[query_id])
            for vec_id in candidates or range(len(vectors))
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return integer-valued vectors to force score ties. One is the zero vector and a third are identical."""
    matrix = np.random.default_rng(0).integers(-9, 10, (600, 8)).astype(float)
    matrix[::3], matrix[10] = matrix[0], 0
    return matrix


def test_exact_search_matches_brute_force(session, vectors):
    df = table(session, vectors)
    result_df = exact_top_k(df, df.filter("vec_id % 10 = 0"), 5, block_components=400)
    assert to_sorted_tuples(result_df) == brute_force_search(
        vectors, range(0, 600, 10), 5
    )


def test_score_bounds_prune_most_exact_vector_reads():
    vectors = np.random.default_rng(1).standard_normal((5_000, 32))
    ids = np.arange(5_000)
    top_ids, _, read_counts = zip(
        *ApproximationFile.of(ids, vectors).search(ids[:10], vectors[:10], 5)
    )
    assert np.concatenate(top_ids).tolist() == [
        row[2] for row in brute_force_search(vectors, range(10), 5)
    ]
    assert max(read_counts) < 100


def test_approximate_search_has_exact_scores_and_high_recall(session, vectors):
    df = table(session, vectors)
    query_ids = [0, *range(20, 600, 10)]
    result_df = approximate_top_k(
        df, df.filter("vec_id % 10 = 0"), 20, tuning_queries=40, shard_components=1_600
    )

    expected = brute_force_search(
        vectors, query_ids, 20, [vec_id for vec_id in range(600) if vec_id != 10]
    )
    actual = to_sorted_tuples(result_df)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        vec_id not in (query_id, 10) and score == vectors[query_id] @ vectors[vec_id]
        for query_id, _, vec_id, score in actual
    )
    sort_keys = [(query_id, -score, vec_id) for query_id, _, vec_id, score in actual]
    assert sort_keys == sorted(set(sort_keys))
    assert (
        compute_recall(result_df, session.createDataFrame(expected, result_df.schema))
        >= 0.9
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_search_handles_fewer_than_k_candidates_and_empty_input(
    session, vectors, search
):
    df = table(session, vectors[:3])
    assert to_sorted_tuples(search(df, df, 20)) == brute_force_search(
        vectors[:3], range(3), 20
    )
    assert search(df.limit(0), df, 20).isEmpty()


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_search_only_compares_vectors_of_same_dimension(session, search):
    vectors = [
        [1.0, 2.0],
        [3.0, 1.0],
        [0.0, 1.0],
        [1.0, 1.0, 1.0],
        [2.0, 0.0, 1.0],
        [7.0],
    ]
    df = session.createDataFrame(
        enumerate(vectors), "vec_id long, embedding array<double>"
    )
    assert to_sorted_tuples(search(df, df, 1).drop("rank")) == [
        (0, 1, 5),
        (1, 0, 5),
        (2, 0, 2),
        (3, 4, 3),
        (4, 3, 3),
    ]


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow(
    session, tmp_path
):
    vectors = enumerate([[1e6, 1 / 256], [1e6, 1 / 256], [1e6, 2 / 256]])
    df = session.createDataFrame(vectors, "vec_id long, embedding array<float>")
    base_score = 256_000_000**2
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert to_sorted_tuples(exact_search(session, str(tmp_path))) == [
        (0, 1, 2, base_score + 2),
        (0, 2, 1, base_score + 1),
    ]
    assert whole_products(
        np.array([[2.0**70, -(2.0**70), 3]]), np.ones(3)
    ).tolist() == [3]
    with pytest.raises(OverflowError):
        whole_products(np.array([[2.0**32]]), np.array([2.0**31]))


def test_recall_generalizes_to_queries_held_out_from_tuning(spark, caplog):
    vectors = np.random.default_rng(3).standard_normal((20_000, 32))
    df = spark.createDataFrame(
        pa.table({"vec_id": range(20_000), "embedding": list(vectors)})
    )
    queries_df = df.filter("vec_id % 20 = 0")
    with caplog.at_level("INFO", "cardloom"):
        actual = set(
            to_sorted_tuples(
                approximate_top_k(df, queries_df, 20), "query_id", "vec_id"
            )
        )

    held_out_ids = [
        row.vec_id
        for row in queries_df.orderBy(F.xxhash64("vec_id"))
        .select("vec_id")
        .collect()[256:]
    ]
    scores = vectors[held_out_ids] @ vectors.T
    scores[range(len(held_out_ids)), held_out_ids] = -np.inf
    expected = {
        (query_id, vec_id)
        for query_id, candidates in zip(held_out_ids, np.argpartition(-scores, 20))
        for vec_id in candidates[:20]
    }
    assert len(actual & expected) >= 0.93 * len(expected)
    assert caplog.records[-1].args[-1] < 0.5


def test_probes_cross_nearest_boundaries_first_and_visit_each_adjacent_bucket_once():
    deltas = perturbations(3, 100).tolist()
    assert deltas[:4] == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [1, 1, 0]]
    assert len(deltas) == len(set(map(tuple, deltas))) == 27


def test_lsh_scans_small_fraction_of_clustered_vectors():
    rng = np.random.default_rng(2)
    points = np.repeat(
        rng.standard_normal((300, 32)), 10, axis=0
    ) + 0.2 * rng.standard_normal((3_000, 32))
    lsh, num_probes = tune_lsh_parameters(
        points[::10],
        points[1::10],
        tables=8,
        max_hashes=12,
        max_probes=64,
        target_recall=0.95,
    )
    buckets = lsh.buckets(points)
    scan_fractions = [
        np.isin(buckets, probed).any(axis=1).mean()
        for probed in lsh.probed_buckets(points[5::100], num_probes)
    ]
    assert num_probes > 1 and np.mean(scan_fractions) < 0.02
