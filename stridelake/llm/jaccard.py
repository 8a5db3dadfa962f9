"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

Each document is represented by its distinct shingles of `width` words, with A-Z lower-cased; a shorter document
yields one shingle. With all sets in a global rarest-first order, two sets can meet the threshold only if their
short prefixes share a shingle. Sets are joined on prefix tokens, pruned by the length, positional and suffix
filters, and verified once per pair. Shingles are compared by 64-bit hash. Identical sets are deduplicated before
the join and represented by their smallest id.

A text that is null or has no words has an empty set and matches nothing. Rows with the same id are treated as one
document with the union of their shingles. Rows with a null id are ignored.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from stridelake.llm.arrays import to_list_array
from stridelake.llm.blocks import map_blocks
from stridelake.llm.columns import unique_column_name
from stridelake.llm.parcels import pack_deltas, unpack_deltas
from stridelake.llm.shingle_sets import (
    PartitioningConfig,
    get_shared_tokens,
    shingle_sets,
)
from stridelake.operators.components import connected_components
from stridelake.operators.skew import lookup_join, salted_join
from stridelake.scratch import materialize
from stridelake.sources.literals import create_literal_df

_SUFFIX_DEPTH = 2
# Keep running hub rounds while each leaves at most this fraction of the comparisons.
_MAX_REMAINING_FRACTION = 0.7

_PREFIXED_SET_SCHEMA = {
    "id": "bigint",
    "size": "bigint",
    "shared": "bigint",
    "prefix": "array<bigint>",
    "tokens": "binary",
}
_SIMILARITY_SCHEMA = {"a": "bigint", "b": "bigint", "similarity": "double"}
_LABEL_SCHEMA = {"id": "bigint", "label": "bigint"}


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join over materialized shingle sets. `links` returns similar pairs, `components` connected components.

    Sets that share a shingle are compared in tiles of about `tile` by `tile` sets, which can run in separate tasks.
    """

    members: DataFrame
    _sets: DataFrame
    _threshold: Fraction
    _tile: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        tile: int = 512,
        spreading: PartitioningConfig = PartitioningConfig(),
    ) -> "JaccardJoin":
        """Build the shingle sets. `members` has `doc_id`, `n_shingles` and `set_id` for each document with words."""
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must lie above 0 and up to 1, and a shingle needs a word."
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        all_sets = materialize(
            shingle_sets(docs, width, exact_threshold, spreading), "shingle-sets"
        )
        hashed_sets = all_sets.withColumn("digest", unhex(sha2("tokens", 256)))
        # Two sets are identical if neither has a unique shingle and their shared shingles match.
        fully_shared_sets = hashed_sets.where("all_shared")
        unique_sets = all_sets.where("NOT all_shared")
        digest_groups = fully_shared_sets.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        )
        grouped_sets = lookup_join(
            fully_shared_sets,
            materialize(digest_groups, "equal-sets"),
            ["digest"],
            "doc_id",
        ).drop("digest")
        singletons = unique_sets.withColumns(
            {"set_id": col("doc_id"), "copies": lit(1)}
        )
        members = grouped_sets.unionByName(singletons)

        distinct_sets = members.where(
            (col("doc_id") == col("set_id")) & col("tokens").isNotNull()
        )
        inputs = [col(name) for name in ("tokens", "doc_id", "size", "copies")]
        prefixed_sets = materialize(
            map_blocks(
                distinct_sets,
                partial(_with_prefixes, exact_threshold),
                inputs,
                _PREFIXED_SET_SCHEMA,
            ),
            "prefixes",
        )
        return cls(
            members.select("doc_id", col("size").alias("n_shingles"), "set_id"),
            prefixed_sets,
            exact_threshold,
            tile,
        )

    def links(self) -> DataFrame:
        """Return every pair of set ids `a` < `b` that meets the threshold, with its `similarity`."""
        entries = self._entries()
        return self._verified(
            self._all_pairs(
                _join_token_stats(entries, _find_cross_class_tokens(entries, attempt=0))
            )
        ).dropna()

    def components(self) -> DataFrame:
        """Return `members` with `component_id`, the smallest id in each document's connected component."""
        labels = self._labels().withColumnRenamed("id", "set_id")
        labelled = lookup_join(self.members, labels, ["set_id"], "doc_id", "left")
        return labelled.select(
            *self.members.columns, coalesce("label", "set_id").alias("component_id")
        )

    def _labels(self) -> DataFrame:
        """Label each set that has a match with the smallest id in its connected component.

        Pairwise comparison is too expensive for large clusters of near-duplicates. So while comparisons outnumber
        prefix entries, the sets containing each shingle are first verified against one representative, the hub.
        The final join is exhaustive and skips only pairs that are already verified or connected.
        """
        spark = self._sets.sparkSession
        entries = self._entries()
        verified_pairs = create_literal_df(spark, _SIMILARITY_SCHEMA)
        labels = create_literal_df(spark, _LABEL_SCHEMA)
        num_entries = entries.count()
        prev_comparisons = math.inf
        for attempt in count():
            token_stats = _find_cross_class_tokens(entries, attempt)
            comparisons = token_stats.agg(
                F.sum(col("outsiders").cast("double") * col("holders"))
            ).first()[0]
            if not comparisons:
                return labels
            is_last = comparisons <= num_entries or (
                attempt > 1 and comparisons > _MAX_REMAINING_FRACTION * prev_comparisons
            )
            active_entries = materialize(
                _join_token_stats(entries, token_stats), "contested-entries"
            )
            pairs = (
                self._all_pairs(active_entries)
                if is_last
                else self._hub_pairs(active_entries)
            )
            newly_verified = materialize(
                self._verified(pairs.join(verified_pairs, ["a", "b"], "left_anti")),
                "verdicts",
            )
            verified_pairs = verified_pairs.unionByName(newly_verified)
            if not newly_verified.dropna().isEmpty():
                labels = _label_components(verified_pairs.dropna())
            if is_last:
                return labels
            # A token confined to one class stays that way, so only cross-class tokens need another round.
            entries = _apply_labels(active_entries.select(entries.columns), labels)
            prev_comparisons = comparisons

    def _entries(self) -> DataFrame:
        """Explode each set into one row per prefix token. `rest` counts the set's shingles from that token onward."""
        entries = self._sets.select(
            "id", "size", "shared", posexplode("prefix").alias("place", "token")
        )
        materialized = materialize(
            entries.withColumn("rest", col("shared") - col("place")).drop("place"),
            "entries",
        )
        return materialized.withColumn("label", col("id"))

    def _hub_pairs(self, entries: DataFrame) -> DataFrame:
        set_struct = struct("id", "label", "size", "rest")
        return self._candidates(
            entries.select(set_struct.alias("x"), col("hub").alias("y"))
        )

    def _all_pairs(self, entries: DataFrame) -> DataFrame:
        """For each token, pair the sets outside its largest class with all sets containing it, using a tiled join."""
        is_outside_largest = col("label") != col("largest")
        set_struct = struct(
            "id", "label", "size", "rest", is_outside_largest.alias("is_outsider")
        )
        num_tile_rows, num_tile_cols = (
            ceil(col(name) / self._tile) for name in ("outsiders", "holders")
        )

        def hash_to_tile(num_tiles: Column) -> Column:
            return pmod(xxhash64("id"), num_tiles)

        def explode_tiles(num_tiles: Column) -> Column:
            return explode(sequence(lit(0), num_tiles - 1))

        left = entries.where(is_outside_largest).select(
            "token",
            hash_to_tile(num_tile_rows).alias("row"),
            explode_tiles(num_tile_cols).alias("column"),
            set_struct.alias("x"),
        )
        right = entries.select(
            "token",
            explode_tiles(num_tile_rows).alias("row"),
            hash_to_tile(num_tile_cols).alias("column"),
            set_struct.alias("y"),
        )
        is_canonical_pair = ~col("y.is_outsider") | (col("x.id") < col("y.id"))
        return self._candidates(
            left.join(right, ["token", "row", "column"]).where(is_canonical_pair)
        )

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Apply the length and positional filters to sets `x` and `y` that share a token, and deduplicate the pairs.

        The positional filter assumes the token is the pair's first common token. This is safe because the first
        common token passes whenever any other does.
        """
        x, y = col("x"), col("y")
        numerator, denominator = self._threshold.as_integer_ratio()
        length_filter = denominator * least(
            x["size"], y["size"]
        ) >= numerator * greatest(x["size"], y["size"])
        positional_filter = (numerator + denominator) * least(
            x["rest"], y["rest"]
        ) >= numerator * (x["size"] + y["size"])
        candidates = pairs.where(
            (x["label"] != y["label"]) & length_filter & positional_filter
        )
        return candidates.select(
            least(x["id"], y["id"]).alias("a"), greatest(x["id"], y["id"]).alias("b")
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return each pair with its similarity, which is null if it is below the threshold."""
        pairs = materialize(pairs, "candidates")
        for join_key, other_key in ("ab", "ba"):
            sets = self._sets.select("id", "size", "tokens").toDF(
                join_key, f"size_{join_key}", f"tokens_{join_key}"
            )
            pairs = salted_join(pairs, sets, [join_key], other_key, "left")
        inputs = [
            col(name) for name in ("tokens_a", "tokens_b", "size_a", "size_b", "a", "b")
        ]
        return map_blocks(
            pairs, partial(_verify_pairs, self._threshold), inputs, _SIMILARITY_SCHEMA
        )


def similarity_components(docs: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs`. Options are passed to `JaccardJoin.of`.

    Rows with a null id get zero shingles and a null component.
    """
    components = JaccardJoin.of(docs, **options).components().drop("set_id")
    joined = docs.select(col("doc_id").cast("long")).join(components, "doc_id", "left")
    return joined.fillna(0, ["n_shingles"]).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by text. All rows with a null id are kept."""
    row_counts = (
        similarity_components(docs, **options)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = col("doc_id") == col("component_id")
    duplicates = materialize(
        row_counts.where(~is_canonical | (col("count") > 1)), "duplicates"
    )

    row_col = unique_column_name(docs, "_row")
    wrapped = docs.select("doc_id", "text", struct("*").alias(row_col))
    deduplicated = lookup_join(
        wrapped.drop("text"),
        duplicates.select("doc_id"),
        ["doc_id"],
        "doc_id",
        "left_anti",
    )
    if not (repeated_ids := duplicates.where(is_canonical).select("doc_id")).isEmpty():
        repeated_rows = lookup_join(
            wrapped, repeated_ids, ["doc_id"], "doc_id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("doc_id").agg(
                min_by(row_col, struct("text")).alias(row_col)
            )
        )
    return deduplicated.select(f"{row_col}.*")


def _find_cross_class_tokens(entries: DataFrame, attempt: int) -> DataFrame:
    """Return statistics for tokens that occur in more than one class (a group of sets with the same label).

    `holders` counts the sets containing the token, `largest` is their most common label, `outsiders` counts
    those with any other label, and `hub` is their representative. On the first attempt the hub is the set with
    the fewest unique shingles, which is the most likely original among near-duplicates.
    """
    hub_sort_key = (
        F.hash(lit(attempt), "label") if attempt else col("size") - col("shared")
    )
    hub = struct(hub_sort_key.alias("draw"), "size", "id", "label", "rest")
    class_stats = entries.select(
        "token", "label", lit(1).alias("sets"), hub.alias("hub")
    )
    if attempt:
        class_stats = class_stats.groupBy("token", "label").agg(
            F.count("*").alias("sets"), F.min("hub").alias("hub")
        )
    token_stats = class_stats.groupBy("token").agg(
        F.sum("sets").alias("holders"),
        (F.sum("sets") - F.max("sets")).alias("outsiders"),
        F.max(struct("sets", "label"))["label"].alias("largest"),
        F.min("hub").alias("hub"),
    )
    return materialize(token_stats.where(col("outsiders") > 0), "contested-shingles")


def _join_token_stats(entries: DataFrame, token_stats: DataFrame) -> DataFrame:
    return lookup_join(entries, token_stats, ["token"], "id")


def _apply_labels(entries: DataFrame, labels: DataFrame) -> DataFrame:
    joined = lookup_join(entries.drop("label"), labels, ["id"], "token", "left")
    return joined.withColumn("label", coalesce("label", "id"))


def _label_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges.select("a", "b"))
    min_ids = components.groupBy("component").agg(F.min("node").alias("label"))
    labels = salted_join(components, min_ids, ["component"], "node")
    return materialize(labels.select(col("node").alias("id"), "label"), "labels")


def _with_prefixes(
    threshold: Fraction,
    packed: pa.Array,
    ids: pa.Array,
    sizes: pa.Array,
    copies: pa.Array,
) -> dict:
    """Compute each set's prefix, dropping sets whose prefix has no shared token.

    A prefix ends where too few shingles remain to meet the threshold.
    """
    shared_tokens = [
        get_shared_tokens(unpack_deltas(tokens), n)
        for tokens, n in zip(packed.to_pylist(), copies.to_pylist())
    ]
    prefix_lengths = [
        _prefix_length(threshold, tokens, size)
        for tokens, size in zip(shared_tokens, sizes.to_pylist())
    ]
    indices = np.flatnonzero(np.array(prefix_lengths) > 0)
    prefixes = [shared_tokens[i][: prefix_lengths[i]] for i in indices]
    return {
        "id": ids.take(indices),
        "size": sizes.take(indices),
        "shared": [len(shared_tokens[i]) for i in indices],
        "prefix": to_list_array(
            np.concatenate([np.empty(0, np.int64), *prefixes]), list(map(len, prefixes))
        ),
        "tokens": [pack_deltas(shared_tokens[i]) for i in indices],
    }


def _prefix_length(threshold: Fraction, shared_tokens: np.ndarray, size: int) -> int:
    return len(shared_tokens) - math.ceil(threshold * size) + 1


def _verify_pairs(threshold: Fraction, *columns: pa.Array) -> dict:
    *set_columns, a, b = columns
    pairs = zip(*(column.to_pylist() for column in set_columns))
    similarities = [
        _similarity(threshold, unpack_deltas(x), unpack_deltas(y), *sizes)
        for x, y, *sizes in pairs
    ]
    return {"a": a, "b": b, "similarity": similarities}


def _similarity(
    threshold: Fraction, x: np.ndarray, y: np.ndarray, size_x: int, size_y: int
) -> float | None:
    """Return the Jaccard similarity of two sets given their shared tokens, or None if it is below the threshold."""
    min_overlap = math.ceil(threshold / (1 + threshold) * (size_x + size_y))
    boundary_token = min(
        x[_prefix_length(threshold, x, size_x) - 1],
        y[_prefix_length(threshold, y, size_y) - 1],
    )
    split_x = x.searchsorted(boundary_token, "right")
    split_y = y.searchsorted(boundary_token, "right")
    overlap = _intersection_size(x[:split_x], y[:split_y])
    if (
        overlap + _overlap_upper_bound(x[split_x:], y[split_y:], _SUFFIX_DEPTH)
        < min_overlap
    ):
        return None
    overlap += _intersection_size(x[split_x:], y[split_y:])
    return overlap / (size_x + size_y - overlap) if overlap >= min_overlap else None


def _intersection_size(x: np.ndarray, y: np.ndarray) -> int:
    return len(np.intersect1d(x, y, assume_unique=True))


def _overlap_upper_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Compute the suffix filter bound: split at a pivot token and cap each side's overlap at its shorter length."""
    if not (depth and len(x) and len(y)):
        return min(len(x), len(y))
    pivot_y = len(y) // 2
    pivot_x = int(x.searchsorted(y[pivot_y]))
    pivot_overlap = int(pivot_x < len(x) and x[pivot_x] == y[pivot_y])
    left_bound = _overlap_upper_bound(x[:pivot_x], y[:pivot_y], depth - 1)
    return (
        left_bound
        + pivot_overlap
        + _overlap_upper_bound(
            x[pivot_x + pivot_overlap :], y[pivot_y + 1 :], depth - 1
        )
    )
