"""The most frequent keys of a counted table, in a list of bounded size."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_rows(counted: DataFrame, most: int) -> DataFrame:
    """Rows of ``counted`` (n and other columns) with the largest n, ``most`` at most.

    Counts are cut where a quarter power of two begins, so only a histogram of a few
    hundred rows is needed to find the limit, and equal counts are in the list together or
    not at all.
    """
    size = F.floor(F.log2("n") * 4)
    least, total = None, 0
    for s, n in sorted(counted.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += n
        if total > most:
            break
        least = s
    return counted.filter(size >= least) if least is not None else counted.limit(0)


def most_frequent(counted: DataFrame, most: int) -> pd.DataFrame:
    """The ``frequent_rows`` of a table of (key, n), sorted by key."""
    return frequent_rows(counted, most).select("key", "n").toArrow().to_pandas().sort_values("key", ignore_index=True)
