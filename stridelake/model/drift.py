"""Feature drift detection between training data and live data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide, when

from stridelake import rules
from stridelake.operators.ordered import OrderedRows, running_sum
from stridelake.scratch import materialize
from stridelake.sources.literals import create_literal_df


def compare_features(train_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute drift metrics per feature: the training and live means, the fraction of live values outside
    the training range, and the exact Kolmogorov-Smirnov statistic.

    Rows are pre-aggregated to a count per distinct value, so only those counts need sorting.
    """

    def unpivot_features(df: DataFrame, is_live: bool) -> DataFrame:
        features = df.select(*(col(name).cast("double") for name in rules.FEATURES))
        return features.unpivot(
            [], list(rules.FEATURES), "feature", "value"
        ).withColumn("is_live", lit(is_live))

    value = col("value")
    train_count = col("train")
    live_count = col("live")
    counts = (
        unpivot_features(train_df, False)
        .unionByName(unpivot_features(live_df, True))
        .groupBy("feature", "value")
        .agg(
            count_if(~col("is_live")).alias("train"), count_if("is_live").alias("live")
        )
    )
    counts = materialize(counts, "feature-values")
    feature_stats = counts.groupBy("feature").agg(
        F.sum(train_count).alias("train_total"),
        F.sum(live_count).alias("live_total"),
        F.min(when(train_count > 0, value)).alias("lowest"),
        F.max(when(train_count > 0, value)).alias("highest"),
    )
    cumulative_counts = OrderedRows.of(counts, ["feature"], ["value"]).running(
        train_so_far=running_sum(train_count), live_so_far=running_sum(live_count)
    )
    cdf_diff = try_divide("train_so_far", "train_total") - try_divide(
        "live_so_far", "live_total"
    )
    out_of_range = (~value.between(col("lowest"), col("highest"))).cast("long")
    all_features = create_literal_df(
        live_df.sparkSession, {"feature": "string"}, zip(rules.FEATURES)
    )
    # `feature_stats` has one row per feature, so it is safe to broadcast.
    return (
        cumulative_counts.rows.join(broadcast(feature_stats), "feature")
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            try_divide(F.sum(value * train_count), F.sum(train_count)).alias(
                "train_mean"
            ),
            try_divide(F.sum(value * live_count), F.sum(live_count)).alias("live_mean"),
            try_divide(F.sum(out_of_range * live_count), F.sum(live_count)).alias(
                "outside_share"
            ),
            F.max(F.abs(cdf_diff)).alias("max_gap"),
        )
    )
