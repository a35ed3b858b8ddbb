"""Keep one row per key, the first under a given ordering.

``row_number() == 1`` over a key is planned by Spark as a partial group limit
before the shuffle and a final one after it, so a hot key is cut to one row
per map task before any data moves: one review id repeated millions of times
costs no more shuffle than a unique one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__first_row_rank"


def first_per_key(df: DataFrame, keys: Sequence[str | Column], ordering: Sequence[Column]) -> DataFrame:
    """Rows of ``df`` that come first within their key under ``ordering``.

    NULL keys form one group.  The ordering should be total over the columns
    that differ, otherwise the pick among tied rows is arbitrary.
    """
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
