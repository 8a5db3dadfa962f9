"""Build each document's set of word shingles, globally ordered by ascending document frequency.

Shingles are shuffled as 64-bit hashes into buckets that compute their document frequency, then regrouped by
document as *tokens*: integers that identify a shingle and sort by its frequency. A shingle unique to one document
cannot match anything, so it only contributes to the set size.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from stridelake.llm.arrays import run_start_mask, mix_hash64, count_unique_values
from stridelake.llm.blocks import map_blocks
from stridelake.llm.columns import text_or_empty
from stridelake.llm.counting import select_most_frequent
from stridelake.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    ShuffleRoute,
    unpack_batches,
    pack_deltas,
)
from stridelake.llm.words import Words
from stridelake.schemas import to_ddl

# A token stores a serial number in these low bits and the shingle's document frequency above them. A value with
# no high bits set is not a token, but a count of shingles unique to the document.
_SERIAL_BITS = 48
_FREQUENT_COUNT = (1 << 15) - 1
_SHUFFLE_BLOCK_BYTES = 4 << 20
_BYTES_PER_WORD = 6
_MIN_SAMPLE_HITS = 4

_SHINGLE_SET_SCHEMA = {
    "doc_id": "bigint",
    "size": "bigint",
    "all_shared": "boolean",
    "tokens": "binary",
}


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings for shingle counting. They do not affect results.

    One in `sample_one_in` documents is sampled to detect shingles frequent enough to skew a bucket. At most
    `max_frequent` of these are broadcast, sorted last and salted across all buckets.
    """

    bucket_shingles: int = 1 << 20
    fan_out: int = 8_192
    sample_one_in: int = 128
    max_frequent: int = 1 << 19


def shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, config: PartitioningConfig
) -> DataFrame:
    """Return one row per document id with at least one word: its set `size` and packed, ascending shared `tokens`.

    `tokens` is null if there are too few to reach the similarity threshold with any other set. `all_shared` is true
    when the tokens cover the entire set.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = text_bytes // (_BYTES_PER_WORD * config.bucket_shingles) + 1
    frequent = docs.sparkSession.sparkContext.broadcast(
        _frequent_shingles(texts, width, config)
    )
    shingle_route = ShuffleRoute(
        partial(_shingle_bucket, buckets, frequent), buckets, config.fan_out
    )
    document_route = ShuffleRoute(
        partial(_document_bucket, buckets), buckets, config.fan_out
    )

    def emit_shingles(block: pa.Array, doc_ids: pa.Array) -> dict:
        hashes, text_indices = _distinct_shingles(block, width)
        return shingle_route.send(
            doc_ids.to_numpy()[text_indices], hashes, TaskContext.get().partitionId()
        )

    def count_shingles(batches: pa.Table) -> pa.Table:
        doc_ids, tokens = _build_bucket_tokens(
            *unpack_batches(batches),
            batches["bucket"][0].as_py(),
            buckets,
            frequent.value,
        )
        return pa.table(
            document_route.send(doc_ids, tokens, batches["bucket"][0].as_py())
        )

    def build_sets(batches: pa.Table) -> pa.Table:
        return _sets(*unpack_batches(batches), threshold)

    shingle_batches = map_blocks(
        texts,
        emit_shingles,
        [col("text"), col("doc_id")],
        PACKED_BATCH_SCHEMA,
        _SHUFFLE_BLOCK_BYTES,
    )
    token_batches = (
        shingle_route.delivered(shingle_batches)
        .groupBy("bucket")
        .applyInArrow(count_shingles, to_ddl(PACKED_BATCH_SCHEMA))
    )
    return (
        document_route.delivered(token_batches)
        .groupBy("bucket")
        .applyInArrow(build_sets, to_ddl(_SHINGLE_SET_SCHEMA))
    )


def get_shared_tokens(tokens: np.ndarray, num_copies: int) -> np.ndarray:
    """Return a set's tokens, excluding those that occur only in its `num_copies` identical copies."""
    return tokens[
        np.searchsorted(
            tokens, min(num_copies + 1, _FREQUENT_COUNT - 1) << _SERIAL_BITS
        ) :
    ]


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct lowercased shingles, and the text index of each hash."""
    words = Words.of(pc.ascii_lower(texts))
    hashes, starts = words.shingles(width)
    text_indices = words.owners[starts]
    is_text_start = run_start_mask(text_indices)
    for text_hashes in np.split(hashes, np.flatnonzero(is_text_start)):
        text_hashes.sort()
    is_distinct = is_text_start | run_start_mask(hashes)
    return hashes[is_distinct].view(np.int64), text_indices[is_distinct]


def _frequent_shingles(
    texts: DataFrame, width: int, config: PartitioningConfig
) -> np.ndarray:
    """Return the most frequent shingles in a sample of documents, in ascending order of frequency."""

    def extract_shingles(block: pa.Array) -> dict:
        return {"shingle": _distinct_shingles(block, width)[0]}

    sample = texts.where(pmod(xxhash64("doc_id"), lit(config.sample_one_in)) == 0)
    shingles = map_blocks(
        sample, extract_shingles, [col("text")], {"shingle": "bigint"}
    )
    counts = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("uses"))
        .where(col("uses") >= _MIN_SAMPLE_HITS)
    )
    top_shingles = select_most_frequent(counts, config.max_frequent).toArrow()
    return top_shingles.sort_by([("uses", "ascending"), ("shingle", "ascending")])[
        "shingle"
    ].to_numpy()


def _lookup_frequent_indices(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return pc.index_in(hashes, value_set=pa.array(frequent)).fill_null(-1).to_numpy()


def _shingle_bucket(
    buckets: int, frequent: Broadcast, doc_ids: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Range-partition hashes so their high byte compresses away within a batch. Frequent shingles are salted."""
    keys = hashes.astype(np.uint64)
    is_frequent = _lookup_frequent_indices(frequent.value, hashes) >= 0
    keys[is_frequent] += mix_hash64(doc_ids[is_frequent])
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _document_bucket(buckets: int, doc_ids: np.ndarray, _: np.ndarray) -> np.ndarray:
    return mix_hash64(doc_ids) % np.uint64(buckets)


def _build_bucket_tokens(
    doc_ids: np.ndarray,
    hashes: np.ndarray,
    bucket_id: int,
    buckets: int,
    frequent: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's tokens and unshared shingle count for one bucket, sorted by document id."""
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    duplicate_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    duplicate_indices = duplicate_indices[
        np.lexsort((doc_ids[duplicate_indices], hashes[duplicate_indices]))
    ]
    is_new_shingle = run_start_mask(hashes[duplicate_indices])
    is_new_pair = is_new_shingle | run_start_mask(doc_ids[duplicate_indices])
    serials = np.cumsum(is_new_shingle) - 1
    doc_freqs = np.minimum(np.bincount(serials[is_new_pair]), _FREQUENT_COUNT - 1)[
        serials
    ]

    tokens = np.zeros(len(hashes), np.int64)
    tokens[duplicate_indices] = np.where(
        doc_freqs > 1, doc_freqs << _SERIAL_BITS | serials * buckets + bucket_id, 0
    )
    frequent_indices = _lookup_frequent_indices(frequent, hashes).astype(np.int64)
    tokens[frequent_indices >= 0] = (
        _FREQUENT_COUNT << _SERIAL_BITS | frequent_indices[frequent_indices >= 0]
    )
    tokens[duplicate_indices[~is_new_pair]] = -1
    unshared_doc_ids, unshared_counts = count_unique_values(doc_ids[tokens == 0])
    doc_ids = np.append(unshared_doc_ids, doc_ids[tokens > 0])
    values = np.append(unshared_counts, tokens[tokens > 0])
    order = np.argsort(doc_ids, kind="stable")
    return doc_ids[order], values[order]


def _sets(doc_ids: np.ndarray, values: np.ndarray, threshold: Fraction) -> pa.Table:
    order = np.argsort(doc_ids)
    values = values[order]
    starts = np.flatnonzero(run_start_mask(doc_ids[order]))
    is_token = values >= 1 << _SERIAL_BITS
    shared_counts = np.add.reduceat(is_token.astype(np.int64), starts)
    sizes = shared_counts + np.add.reduceat(np.where(is_token, 0, values), starts)
    candidate_mask = (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    tokens = np.split(values[is_token], np.cumsum(shared_counts)[:-1])
    packed = [
        pack_deltas(np.sort(doc_tokens)) if is_candidate else None
        for doc_tokens, is_candidate in zip(tokens, candidate_mask)
    ]
    return pa.table(
        [
            doc_ids[order[starts]],
            sizes,
            shared_counts == sizes,
            pa.array(packed, pa.binary()),
        ],
        names=list(_SHINGLE_SET_SCHEMA),
    )
