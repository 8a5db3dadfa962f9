"""Feature preparation and deterministic train/holdout splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stridelake import rules
from stridelake.functions.values import finite_or_null, uniform_draw

TRAIN = "train"
HOLDOUT = "holdout"


def fill_features(df: DataFrame) -> DataFrame:
    """Impute null, NaN and infinite features with the defaults used in live scoring."""
    defaults = rules.POINT_DEFAULTS | rules.CONDITION_DEFAULTS
    return df.withColumns(
        {
            name: coalesce(finite_or_null(col(name)), lit(defaults[name]))
            for name in rules.FEATURES
        }
    )


def labelled_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label, with missing features imputed."""
    return fill_features(df.where(col(rules.LABEL).isNotNull()))


def _split_label(is_holdout: Column) -> Column:
    return when(is_holdout, HOLDOUT).otherwise(TRAIN)


def split_rows(
    df: DataFrame,
    holdout_fraction: float = rules.HOLDOUT_FRACTION,
    seed: int = rules.SEED,
) -> DataFrame:
    """Add a `split` column derived from `row_id`. Unlike `randomSplit`, it is independent of the file layout."""
    return df.withColumn(
        "split", _split_label(uniform_draw(seed, "row_id") < holdout_fraction)
    )


def split_sessions(
    points: DataFrame,
    holdout_fraction: float = rules.HOLDOUT_FRACTION,
    seed: int = rules.SEED,
) -> DataFrame:
    """Add a `split` column assigned per session, to avoid leakage between correlated neighbouring points.

    The sessions with the highest and lowest random draws go to different splits, so neither split is empty.
    """
    draw = uniform_draw(seed, "session_id")
    min_draw, max_draw = points.agg(F.min(draw), F.max(draw)).first()
    return points.withColumn(
        "split",
        _split_label(
            ((draw < holdout_fraction) | (draw == min_draw)) & (draw != max_draw)
        ),
    )


def side(df: DataFrame, split_name: str) -> DataFrame:
    """Filter to the training or holdout split."""
    return df.where(col("split") == split_name)
