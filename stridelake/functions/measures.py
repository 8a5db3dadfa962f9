"""Running metrics and their dashboard labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from stridelake import rules


def efficiency_factor(avg_cadence: Column, avg_hr: Column) -> Column:
    """Return steps per heartbeat: 0 if the heart rate is 0, otherwise null if either average is null."""
    return when(avg_hr == 0, 0.0).otherwise(try_divide(avg_cadence, avg_hr))


def band(value: Column, bands: tuple[str, Mapping[str, float]]) -> Column:
    """Return the label of the band containing `value`, or null if `value` is null."""
    lowest_band, lower_bounds = bands
    label = when(value.isNotNull(), lowest_band)
    for band_name, bound in lower_bounds.items():
        label = when(value >= bound, band_name).otherwise(label)
    return label


def efficiency_band(factor: Column) -> Column:
    """Return the factor's band, rounding to nine decimals to avoid floating-point error at band boundaries."""
    return band(F.round(factor, 9), rules.EFFICIENCY_BANDS)


def fatigue_status(
    is_fatigued: Column,
    fatigued_label: str = rules.FATIGUED,
    rested_label: str = rules.RESTED,
) -> Column:
    return when(is_fatigued, fatigued_label).when(~is_fatigued, rested_label)
