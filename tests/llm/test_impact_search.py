"""Test that impact search matches brute-force scoring while usually reading and rescoring far less data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from stridelake.llm.impact_search import (
    ImpactIndex,
    Shard,
    ShardSearch,
    quantise_vector,
)
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
COMPONENTS = st.integers(-3, 3) | st.integers(-(2**29), 2**29)


@settings(max_examples=300, deadline=None)
@given(
    arrays(np.int64, (40, 4), elements=COMPONENTS),
    arrays(np.int64, 4, elements=COMPONENTS),
    st.integers(1, 6),
)
def test_single_shard_search_is_exact_with_ties_zeros_and_large_components(
    vectors, query, k
):
    ids, scores = ShardSearch(Shard.of(np.arange(40), vectors, levels=3)).top(query, k)
    expected = brute_force.find_top_matches(
        {0: query.tolist()}, dict(enumerate(vectors.tolist())), k, skip_own=False
    )
    assert list(zip(ids, scores)) == [row[2:] for row in expected]


def test_search_usually_terminates_early():
    vectors = np.random.default_rng(0).normal(0, 32, (4_000, 64)).astype(np.int64)
    shard = Shard.of(np.arange(len(vectors)), vectors, levels=32)
    search = ShardSearch(shard)
    for query in vectors[:50]:
        assert (
            search.top(query, 5)[1].tolist()
            == sorted(vectors @ query, reverse=True)[:5]
        )
    assert search.postings_read < 0.7 * 50 * len(
        shard.postings
    ) and search.rescored < 0.05 * 50 * len(vectors)


@pytest.mark.parametrize("skip_own", [False, True])
def test_search_is_exact_across_shards_and_blocks_with_duplicate_vectors(
    spark, skip_own
):
    random_vectors = np.random.default_rng(1).integers(-9, 9, (600, 6)).tolist()
    vectors = {
        i - 100: random_vectors[i] if i % 3 else random_vectors[0] for i in range(600)
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 13 == 0}
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors.items()).withColumns(
        dict.fromkeys(["shard", "block", "score"], lit("mine"))
    )
    matches_df = ImpactIndex.build(vectors_df, shard_rows=100).search(
        vectors_df.where("vec_id % 13 = 0"), 4, skip_own, block_rows=10
    )
    assert_rows(matches_df, brute_force.find_top_matches(queries, vectors, 4, skip_own))


def test_search_handles_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, 0, 5])]
    ignored_rows = [
        (1, [1, 2]),
        (2, [4]),
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
        (7, [2**31, 0]),
    ]
    index = ImpactIndex.build(make_df(spark, VECTOR_SCHEMA, valid_rows + ignored_rows))
    queries = [(1, [1, 2]), (8, [1, 1, 1, 1])]
    expected = brute_force.find_top_matches(
        dict(queries), dict(valid_rows), 9, skip_own=True
    )
    assert_rows(
        index.search(
            make_df(spark, VECTOR_SCHEMA, [*queries, (9, None)]), 9, skip_own=True
        ),
        expected,
    )
    assert index.search(make_df(spark, VECTOR_SCHEMA, []), 9).isEmpty()


def test_quantise_vector_rounds_down_and_nulls_unrepresentable_values(spark):
    vectors_df = make_df(
        spark,
        "x array<float>",
        [([0.5, -0.001, None, float("nan"), float("inf"), 1e30],)],
    )
    assert_rows(
        vectors_df.select(quantise_vector(col("x"), 256)),
        [([128, -1, None, None, None, None],)],
    )


@pytest.mark.parametrize("count", [0, 12])
def test_index_is_searchable_after_save_and_load(spark, tmp_path, count):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-9, 9, (count, 3)).tolist())
    )
    queries = {100: [1, -2, 3], 101: [0, 5, 0]}
    path = str(tmp_path / "index")
    ImpactIndex.build(
        make_df(spark, VECTOR_SCHEMA, vectors.items()), shard_rows=2
    ).save(path)
    matches_df = ImpactIndex.load(spark, path).search(
        make_df(spark, VECTOR_SCHEMA, queries.items()), 12
    )
    assert_rows(
        matches_df, brute_force.find_top_matches(queries, vectors, 12, skip_own=False)
    )
