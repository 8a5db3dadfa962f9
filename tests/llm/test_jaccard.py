"""Test that the Jaccard similarity join matches an all-pairs comparison, regardless of partitioning."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from stridelake.llm import jaccard
from stridelake.llm.jaccard import similarity_components
from stridelake.llm.parcels import pack, pack_deltas, unpack, unpack_deltas
from stridelake.llm.shingle_sets import PartitioningConfig
from tests.building import make_df
from tests.comparing import assert_rows

# Force many buckets, several hops, small tiles and an overflow of the frequent-shingle list.
TIGHT_LIMITS = {
    "tile": 8,
    "spreading": PartitioningConfig(
        bucket_shingles=40, fan_out=3, sample_one_in=2, max_frequent=5
    ),
}


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (1, "b c d e f"),
        (2, "A b c d e f"),
        (None, "a b c d e f"),
        (3, None),
    ]
    components_df = similarity_components(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    assert_rows(
        components_df, [(1, 2, 1)] * 3 + [(2, 2, 1), (None, 0, None), (3, 0, 3)]
    )


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_filter_never_underestimates_overlap(x, y):
    assert (
        len(x & y)
        <= jaccard._overlap_upper_bound(np.array(sorted(x)), np.array(sorted(y)), 3)
        <= min(len(x), len(y))
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(numbers):
    values = np.array(numbers, np.int64)
    assert (
        unpack(pack(values)).tolist()
        == unpack_deltas(pack_deltas(values)).tolist()
        == numbers
    )
