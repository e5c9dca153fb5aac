"""Distinguish known regions from the unknown-region placeholder."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for offers whose portal provides no region.
UNKNOWN_REGION = "Neznamy"


def is_known_region(region_col: str = "region") -> Column:
    """Check that the region is neither null nor the placeholder."""
    return F.col(region_col).isNotNull() & (F.col(region_col) != UNKNOWN_REGION)
