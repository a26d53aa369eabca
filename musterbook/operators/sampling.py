"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.draws import DEFAULT_SEED, RowRandomizer
from musterbook.workspace import materialise

_RANGE_BITS = 16


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    one_in_n: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``ceil(stratum_rows / one_in_n)`` rows per stratum and add ``stratum_rows``.

    ``sampleBy`` meets its fractions only on average and can miss a small stratum. This function
    hashes the unique ``key`` and selects the rows with the lowest hashes in each stratum.
    Row counts per hash range identify the ranges needed, so only their rows are ranked.
    """
    hashed = df.withColumns(
        {
            "_stratum": F.struct(*strata),
            "_ticket": RowRandomizer(F.col(key), seed).ticket("sample"),
        }
    ).withColumn("_range", F.shiftright("_ticket", 64 - _RANGE_BITS))
    stratum_window = Window.partitionBy("_stratum")
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_range")) - F.col(
        "count"
    )
    candidate_ranges = materialise(
        hashed.groupBy("_stratum", "_range")
        .count()
        .withColumns(
            {
                "_before": preceding_rows,
                "stratum_rows": F.sum("count").over(stratum_window),
            }
        )
        .filter(f"_before * {one_in_n} < stratum_rows")
        .drop("count")
    )
    range_window = Window.partitionBy("_stratum", "_range").orderBy("_ticket", key)
    return (
        hashed.join(candidate_ranges, ["_stratum", "_range"])
        .withColumn("_rank", F.row_number().over(range_window))
        .filter(f"(_before + _rank - 1) * {one_in_n} < stratum_rows")
        .select(*df.columns, "stratum_rows")
    )
