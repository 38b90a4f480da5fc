"""Customer segmentation by spend."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive lower bound on customer spend for each segment.
SEGMENT_THRESHOLDS = {"VIP": 5000, "Premium": 2000, "Regular": 500}
LOWEST_SEGMENT = "New"


def spend_segment(
    spend: Column, thresholds: Mapping[str, int] = SEGMENT_THRESHOLDS
) -> Column:
    """Return the highest segment whose threshold is exceeded. Null or negative spend maps to the lowest."""
    segments_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return F.coalesce(
        *(F.when(spend > thresholds[name], name) for name in segments_desc),
        F.lit(LOWEST_SEGMENT)
    )
