"""Data-quality checks on loaded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.text import utf8_bytes


def check_widths(df: DataFrame, widths: dict[str, int], enforce: bool = False) -> DataFrame:
    """Flag string values wider (UTF-8 bytes) than ``widths``.

    Adds ``warnings``: an array of ``too_long:<column>`` for every column
    over its width (empty when none). With ``enforce`` the first such
    warning also becomes the row's ``reason`` when it has none yet, so the
    row is rejected instead of kept.
    """
    flags = [F.when(utf8_bytes(c) > n, F.lit(f"too_long:{c}")) for c, n in widths.items()]
    out = df.withColumn("warnings", F.filter(F.array(*flags), lambda x: x.isNotNull()))
    if enforce:
        first = F.get(F.col("warnings"), 0)
        reason = F.coalesce(F.col("reason"), first) if "reason" in df.columns else first
        out = out.withColumn("reason", reason)
    return out
