"""Mix sources to target weights using hash-threshold sampling, without sorting any documents.

Each document has a deterministic sampling hash, `draw`. A source contributes full passes over its documents, plus
a partial pass over those whose hash is below a threshold. The threshold comes from a histogram of word counts by
hash, refining only the bucket in which the budget is exhausted. Because the hashes are deterministic, the mix for
a smaller budget is always a subset of the mix for a larger one.

A null source is treated like any other source. A null text has zero words. Duplicate rows have the same hash, so
they are included or excluded together. Documents are never truncated: a source misses its target by at most half
the word count of the documents at a single hash value.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stridelake.llm.columns import unique_column_name, text_or_empty
from stridelake.operators.ordered import OrderedRows, running_count
from stridelake.operators.skew import lookup_join
from stridelake.scratch import materialize

# Takes a DataFrame with one row per `source` and adds a `weight` column.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 60
_BUCKET_BITS = 12
_TARGET_COLUMNS = ("source_key", "budget", "source_size", "target", "passes")


def weight_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in `weights`, falling back to `default`."""
    weight_exprs = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_exprs, lit(float(default)))
    )


def weight_round_robin(*weights: float) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to the sources in code point order, with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = (
            OrderedRows.of(sources, [], ["source_key"])
            .running(turn=running_count())
            .rows
        )
        weight_index = ((col("turn") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        )

    return assign_weights


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `size` in words and `draw`, so the texts are scanned only once."""
    word_count = regexp_count(text_or_empty(), lit(r"\S+")).cast("long")
    return materialize(
        docs.select(
            "doc_id", "source", word_count.alias("size"), _draw(seed).alias("draw")
        ),
        "sizes",
    )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan per source and budget: the `target` word count, full `passes` and partial-pass `threshold`."""

    thresholds: DataFrame
    budgets: Sequence[float]

    @classmethod
    def fit(
        cls,
        doc_sizes: DataFrame,
        weighting: Weighting,
        budgets: Sequence[float],
        max_passes: float,
    ) -> "MixPlan":
        """Build a plan from the output of `measure_documents`. Each budget is a multiple of the total word count.

        A budget is allocated to sources by weight. Each target is capped at `max_passes` times its source's word
        count, and the excess is redistributed to the other sources until none exceeds its cap.
        """
        if not budgets or min(*budgets, max_passes) < 0:
            raise ValueError(
                "At least one budget is needed, and neither budgets nor passes may be negative."
            )
        keyed = doc_sizes.withColumn("source_key", _source_key())
        source_sizes = keyed.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = materialize(
            weighting(materialize(source_sizes, "source-sizes")), "source-weights"
        )
        targets = reduce(
            DataFrame.unionByName,
            (
                _allocate_source_targets(sources, budget, max_passes)
                for budget in set(budgets)
            ),
        )
        return cls(
            _find_sampling_thresholds(keyed.where(col("size") > 0), targets),
            tuple(budgets),
        )

    def with_copies(
        self, df: DataFrame, budget: float, sampling_hash: Column
    ) -> DataFrame:
        """Add `copies`, the number of times each row is sampled, and its source's `source_size` and `target`."""
        if budget not in self.budgets:
            raise ValueError(
                f"The plan holds the budgets {self.budgets}, not {budget}."
            )
        key_col, hash_col, plan_col = (
            unique_column_name(df, name) for name in ("_source_key", "_draw", "_plan")
        )
        budget_thresholds = self.thresholds.where(col("budget") == budget)
        lookup = budget_thresholds.select(
            col("source_key").alias(key_col), struct("*").alias(plan_col)
        )
        joined = lookup_join(
            df.withColumns({key_col: _source_key(), hash_col: sampling_hash}),
            lookup,
            [key_col],
            hash_col,
            "left",
        )
        copies = col(plan_col)["passes"] + (
            col(hash_col) < col(plan_col)["threshold"]
        ).cast("long")
        new_columns = {
            name: col(plan_col)[name] for name in ("source_size", "target")
        } | {"copies": zeroifnull(copies)}
        return joined.withColumns(new_columns).drop(key_col, hash_col, plan_col)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_passes: float,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs` as many times as it is sampled, with its columns unchanged."""
    plan = MixPlan.fit(measure_documents(docs, seed), weighting, [budget], max_passes)
    wrapped = docs.select("source", _draw(seed).alias("draw"), struct("*").alias("row"))
    copy_counts = plan.with_copies(wrapped, budget, col("draw"))
    return copy_counts.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _draw(seed: int) -> Column:
    """Return a `_DRAW_BITS`-bit sampling hash of the id, or of the text if the id is null."""
    hash_inputs = [
        col("doc_id").cast("string"),
        when(col("doc_id").isNull(), text_or_empty()),
    ]
    return shiftrightunsigned(xxhash64(lit(seed), *hash_inputs), 64 - _DRAW_BITS)


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_passes: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = greatest("weight", lit(0.0))
    size = col("source_size")
    cap = size * float(max_passes)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = float(budget) * F.sum(size) - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(weight * words_per_weight, cap)
    passes = zeroifnull(floor(try_divide(target, size)))
    return sources.withColumns(
        {"budget": lit(float(budget)), "target": target, "passes": passes}
    ).select(*_TARGET_COLUMNS)


def _find_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Refine each target's threshold from the high bits down, until its boundary bucket has a single hash value.

    `missing` is the number of words still needed from documents whose hash is at or above `threshold`.
    """
    remaining_words = col("target") - col("passes") * col("source_size")
    targets = targets.withColumns(
        {"threshold": lit(0).cast("long"), "missing": remaining_words}
    )
    is_unresolved = col("missing") > 0
    resolved = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if targets.where(is_unresolved).isEmpty():
            break
        resolved.append(targets.where(~is_unresolved))
        targets = materialize(
            _refine_boundary_buckets(doc_sizes, targets.where(is_unresolved), shift),
            "thresholds",
        )
    return reduce(DataFrame.unionByName, resolved, targets).drop("missing")


def _refine_boundary_buckets(
    doc_sizes: DataFrame, targets: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket and select the sub-bucket where the cumulative word count reaches the target."""
    parent_bucket = shiftleft(
        shiftright("draw", shift + _BUCKET_BITS), shift + _BUCKET_BITS
    )
    boundary_docs = lookup_join(
        doc_sizes.withColumn("threshold", parent_bucket),
        targets,
        ["source_key", "threshold"],
        "draw",
    )
    histogram = boundary_docs.groupBy(
        *_TARGET_COLUMNS,
        "missing",
        shiftleft(shiftright("draw", shift), shift).alias("bucket"),
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    # Each target has at most 2 ** _BUCKET_BITS buckets, so window partitions stay small for any source.
    bucket_window = Window.partitionBy("source_key", "budget").orderBy("bucket")
    words = col("words")
    remaining_words = col("missing")
    cumulative = histogram.withColumns(
        {
            "missing": remaining_words - (F.sum(words).over(bucket_window) - words),
            "is_last": lead(words).over(bucket_window).isNull(),
        }
    )
    boundary_buckets = cumulative.where(
        (remaining_words > 0) & ((remaining_words <= words) | col("is_last"))
    )
    has_single_hash = col("lowest") == col("highest")
    rounded_threshold = col("lowest") + (2 * remaining_words >= words).cast("long")
    return boundary_buckets.select(
        *_TARGET_COLUMNS,
        when(has_single_hash, rounded_threshold)
        .otherwise(col("bucket"))
        .alias("threshold"),
        when(has_single_hash, 0.0).otherwise(remaining_words).alias("missing"),
    )
