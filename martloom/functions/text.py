"""String normalisation and aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_email(email: Column | str) -> Column:
    """Lowercase an email address for use as an identity key, converting empty strings to null."""
    return F.lower(F.nullif(email, F.lit("")))


def concat_sorted_distinct(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.collect_set(column)), ", ")
