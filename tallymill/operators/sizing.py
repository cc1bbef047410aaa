"""Estimate DataFrame input sizes from query plan statistics, without scanning data."""

from pyspark.sql import DataFrame

MEGABYTE = 1024 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of a DataFrame's inputs. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
