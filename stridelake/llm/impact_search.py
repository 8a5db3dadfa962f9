"""Exact top-k inner product search on an impact-ordered index (Anh and Moffat, SIGIR 2006).

Vectors are partitioned into shards of bounded size. Within a shard, each dimension has a posting list, split into
segments of equal quantised impact. A query processes the segments of all dimensions in descending order of
contribution. It terminates early once score bounds leave only a few top-k candidates, then rescores those exactly.

Vectors have integer components, and shorter vectors are zero-padded. A row is ignored if its id or vector is null,
if the vector contains a null, or if its L2 norm is 2 ** 31 or more, since a score could overflow 64 bits. Rows are
deduplicated by id, keeping the lexicographically smallest vector.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stridelake.llm.arrays import to_list_array, run_start_mask
from stridelake.operators.skew import top_n_per_key
from stridelake.scratch import materialize

# Fractions of a query's total contribution at which to check for early termination.
_CHECKPOINTS = (0.88, 0.92, 0.95, 0.98)
# Fraction of a shard below which exact rescoring is cheaper than further pruning.
_RESCORED_SHARE = 0.03
_ROUNDING_MARGIN = 1e-9

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class Shard(NamedTuple):
    """Vectors sorted by id, with their postings. `lows` and `highs` bound the component values of each segment."""

    ids: np.ndarray
    components: np.ndarray
    postings: np.ndarray
    lengths: np.ndarray
    dimensions: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, levels: int) -> "Shard":
        """Index a matrix with up to `levels` impact levels per dimension and sign. Zeros have no postings."""
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions]
        step_sizes = np.abs(vectors).max(axis=0)[dimensions] // levels + 1
        impacts = np.sign(values) * (np.abs(values) // step_sizes + 1)
        segment_keys = dimensions * (2 * levels + 1) - impacts
        order = np.argsort(segment_keys, kind="stable")
        starts = np.flatnonzero(run_start_mask(segment_keys[order]))
        lows, highs = (
            ufunc.reduceat(values[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        lengths = np.diff(starts, append=len(order))
        return cls(
            ids,
            vectors.ravel(),
            rows[order],
            lengths,
            dimensions[order[starts]],
            lows,
            highs,
        )


class ShardSearch:
    """Score-at-a-time search over one shard. Tracks the number of postings read and vectors rescored."""

    def __init__(self, shard: Shard):
        self._shard = shard
        self._vectors = shard.components.reshape(len(shard.ids), -1)
        self._segments = np.split(shard.postings, np.cumsum(shard.lengths))
        self._first_segments = np.flatnonzero(run_start_mask(shard.dimensions))
        self.width = self._vectors.shape[1]
        self.postings_read = self.rescored = 0

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors, breaking ties by ascending id."""
        candidates = self._possible_members(query, k)
        self.rescored += len(candidates)
        scores = self._vectors[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self._shard.ids[candidates[top_k]], scores[top_k]

    def _possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the candidate rows whose score upper bound reaches a lower bound on the k-th best score."""
        shard = self._shard
        num_vectors = len(self._shard.ids)
        weights = query[shard.dimensions].astype(float)
        gains = np.maximum(weights * shard.lows, weights * shard.highs)
        if num_vectors <= k or not gains.any():
            return np.arange(min(num_vectors, k))
        order = np.argsort(-np.abs(gains))[: np.count_nonzero(gains)]
        progress = np.cumsum(np.abs(gains[order]) * shard.lengths[order])
        margin = _ROUNDING_MARGIN * np.abs(gains).sum()

        accumulators = np.zeros(num_vectors)
        unread_gains = np.maximum(gains, 0)
        unseen_dimensions = np.full(num_vectors, np.count_nonzero(query))
        for segments in filter(
            len,
            np.split(
                order, progress.searchsorted(np.multiply(_CHECKPOINTS, progress[-1]))
            ),
        ):
            postings = np.concatenate(
                [self._segments[segment] for segment in segments.tolist()]
            )
            accumulators += np.bincount(
                postings,
                np.repeat(gains[segments], shard.lengths[segments]),
                num_vectors,
            )
            unseen_dimensions -= np.bincount(postings, minlength=num_vectors)
            self.postings_read += len(postings)
            unread_gains[segments] = 0
            # A vector appears in at most one segment per dimension, so only unseen dimensions can raise its score.
            max_gains = np.sort(
                np.maximum.reduceat(unread_gains, self._first_segments)
            )[::-1]
            max_remaining = np.cumsum(np.append(0, max_gains)).take(
                unseen_dimensions, mode="clip"
            )
            top_k = np.argpartition(accumulators, -k)[-k:]
            candidates = np.flatnonzero(
                accumulators
                >= (self._vectors[top_k] @ query).min() - max_remaining - margin
            )
            if len(candidates) <= k + _RESCORED_SHARE * num_vectors:
                break
        return candidates


def quantise_vector(vector: Column, scale: int) -> Column:
    """Quantise each component to floor(`scale` * x). Null, non-finite and out-of-range components become null."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled))

    return transform(vector, quantise_component)


class ImpactIndex(NamedTuple):
    """A materialized index table with one row per shard, and the number of shards."""

    table: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 8_192, levels: int = 32
    ) -> "ImpactIndex":
        """Index all valid (`vec_id`, `vector`) rows, with about `shard_rows` rows per shard."""

        def index_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            shard = Shard.of(
                table["vec_id"].to_numpy(), _to_matrix(table["vector"]), levels
            )
            columns = {
                name: to_list_array(values, [len(values)])
                for name, values in shard._asdict().items()
            }
            return pa.table({"shard": table["shard"][:1], **columns})

        sharded_df, num_shards = _assign_vector_groups(vectors, shard_rows, "shard")
        schema = ", ".join(
            ["shard bigint", *(f"{name} array<bigint>" for name in Shard._fields)]
        )
        return cls(
            materialize(
                sharded_df.groupBy("shard").applyInArrow(index_shard, schema),
                "impact-index",
            ),
            num_shards,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so later queries can reuse it."""
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImpactIndex":
        table = spark.read.parquet(path)
        return cls(table, table.agg(zeroifnull(F.max("shard")) + 1).first()[0])

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = False,
        block_rows: int = 2_048,
    ) -> DataFrame:
        """Return the top `k` matches per (`vec_id`, `vector`) query as `query_id`, `rank`, `vec_id` and `score`.

        Ties are broken by ascending id. `skip_own` excludes the vector with the same id as the query. Each task
        searches a block of about `block_rows` queries against one shard and emits at most `k` rows per query.
        """

        def search_tile(shard_table: pa.Table, block: pa.Table) -> pa.Table:
            hits = [np.empty((3, 0), np.int64)]
            if shard_table.num_rows and block.num_rows:
                searcher = ShardSearch(
                    Shard(
                        *(
                            shard_table[name][0].values.to_numpy()
                            for name in Shard._fields
                        )
                    )
                )
                for query_id, query in zip(
                    block["vec_id"].to_numpy(),
                    _to_matrix(block["vector"], searcher.width),
                ):
                    ids, scores = searcher.top(query, k + skip_own)
                    query_hits = np.stack([np.full(len(ids), query_id), ids, scores])
                    hits.append(
                        query_hits[:, ids != query_id][:, :k]
                        if skip_own
                        else query_hits
                    )
            return pa.table(
                list(np.hstack(hits)), names=["query_id", "vec_id", "score"]
            )

        def replicate(df: DataFrame, col_name: str, num_copies: int) -> DataFrame:
            replicated_df = df.withColumn(
                col_name, explode(sequence(lit(0).cast("long"), lit(num_copies - 1)))
            )
            return replicated_df.repartition(num_partitions, "shard", "block").groupBy(
                "shard", "block"
            )

        query_blocks, num_blocks = _assign_vector_groups(queries, block_rows, "block")
        # (shard, block) tiles are small but compute-heavy, so set a partition count to stop Spark coalescing by size.
        num_partitions = min(
            4 * self.shards * num_blocks,
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        tiles = replicate(self.table, "block", num_blocks).cogroup(
            replicate(query_blocks, "shard", self.shards)
        )
        top_k_df = top_n_per_key(
            tiles.applyInArrow(search_tile, _HIT_SCHEMA),
            ["query_id"],
            [desc("score"), col("vec_id")],
            k,
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def _assign_vector_groups(
    vectors: DataFrame, group_rows: int, group_col: str
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id and hash-bucketed into `group_col`, and the number of groups."""
    df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    ).dropna(subset="vec_id")
    num_groups = max(math.ceil(df.count() / group_rows), 1)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = (
        df.where(squared_norm < 2.0**62)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return (
        valid_df.withColumn(group_col, pmod(xxhash64("vec_id"), lit(num_groups))),
        num_groups,
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `width` (by default, the longest vector's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
