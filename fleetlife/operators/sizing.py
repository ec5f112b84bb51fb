"""Joins whose broadcast side is size-checked first.

A per-unit or per-request table is usually small enough to broadcast, which
keeps the large telemetry side from shuffling at all.  It is computed once and
written to the shared folder, then counted there.  Only below a row bound is it
broadcast; beyond that the join shuffles both sides.  As both are then plain
shuffles of stored rows, adaptive execution splits a unit that holds a large
share of them, which it can't where one side is an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.session import run_dir


def fits_broadcast(df: DataFrame, max_rows: int = K.BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def stored(df: DataFrame, purpose: str = "stored") -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back, so that it is computed once."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_checked(large: DataFrame, small: DataFrame, on, how: str = "left",
                 max_rows: int = K.BROADCAST_MAX_ROWS) -> DataFrame:
    """``large.join(small, on, how)``, broadcasting ``small`` only when it is proven small."""
    small = stored(small, "join-side")
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return large.join(small, on, how)
