"""Estimates from mergeable sketches, using one scan and a shuffle independent of the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.reshape import aggregate_per_column, cells
from musterbook.operators.skew import BROADCAST_ROWS, look_up
from musterbook.schemas import MONEY_TYPE

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# This many counters keep the frequent-items sketch error below 1/4,000 of the row count.
_TRACKED_VALUES = 10_000
# A KLL sketch of this size has a normalised rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 3_000
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Return the bucket key for a two-stage merge, so no single task receives every sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS)).alias("merger")


def _hll_sketch(column: str) -> Column:
    # Hash first, because the sketch skips empty strings and supports only a few types.
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS)


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (``filled_rows``) and ``distinct_estimate``."""
    partial_sketches = df.groupBy(_merge_bucket()).agg(
        *(F.count(name).alias(f"{name}_rows") for name in columns),
        *(_hll_sketch(name).alias(f"{name}_sketch") for name in columns),
    )
    return aggregate_per_column(
        partial_sketches,
        columns,
        lambda name: {
            "filled_rows": F.coalesce(F.sum(f"{name}_rows"), F.lit(0)),
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_union_agg(f"{name}_sketch")
            ),
        },
    )


def estimate_rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Estimate the daily and trailing-window distinct counts for each date in the data.

    Rows are aggregated into one sketch per day; only the sketches are replicated across windows.
    """
    partial_sketches = df.groupBy(date_col, _merge_bucket()).agg(
        _hll_sketch(value_col).alias("sketch")
    )
    daily = partial_sketches.groupBy(date_col).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    day_estimate = F.when(F.col("days_on") == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily.withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add(date_col, "days_on").alias(date_col))
        .agg(
            F.max(day_estimate).alias("day_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("window_estimate"),
        )
        .filter("day_estimate IS NOT NULL")
    )


def estimate_money_quantiles(
    df: DataFrame, key: str, amount_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``value_count`` and approximate percentile for each ``key`` and ``pct``.

    The KLL sketch is randomised, so estimates for large groups vary slightly between runs.
    """
    cents = (F.col(amount_col) * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE)
    merged = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged, F.lit([pct / 100 for pct in percentiles])
    )
    return (
        df.filter(F.isnotnull(amount_col))
        .groupBy(key, _merge_bucket())
        .agg(F.count("*").alias("value_count"), sketch.alias("sketch"))
        .groupBy(key)
        .agg(F.sum("value_count").alias("value_count"), estimates.alias("cents"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(key, "value_count", F.inline(F.arrays_zip("pct", "cents")))
        .withColumn(
            "estimate", (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY_TYPE)
        )
        .select(key, "pct", "value_count", "estimate")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the non-null values whose estimated count exceeds ``share`` of all rows."""
    if share < 1 / 2_000:
        raise ValueError(f"a share of {share} is too close to the error of the sketch")
    merged = f"approx_top_k_combine(sketch, {_TRACKED_VALUES})"
    return (
        cells(df, columns)
        .groupBy("column_name", _merge_bucket())
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(
                f"approx_top_k_estimate({merged}, {math.ceil(2 / share)}) AS leaders"
            ),
        )
        .select("column_name", "rows", F.inline("leaders"))
        .filter(F.isnotnull("item") & (F.col("count") > F.col("rows") * share))
        .selectExpr("column_name", "item AS frequent_value", "count AS row_estimate")
    )


@dataclass(frozen=True)
class BloomFilterTable:
    """A blocked Bloom filter stored as a table of 64-bit words so it can scale to any size.

    Each value sets a few bits within one word. At four values per word, the false positive rate
    is about 0.5%. There are no false negatives.
    """

    words: DataFrame
    word_count: int

    _VALUES_PER_WORD = 4
    _BITS_PER_VALUE = 6

    @classmethod
    def of(cls, df: DataFrame, value: Column) -> BloomFilterTable:
        word_count = df.count() // cls._VALUES_PER_WORD + 1
        hashed = cls._place(df, value, word_count)
        return cls(
            hashed.groupBy("_word").agg(F.bit_or("_mask").alias("_bits")), word_count
        )

    def screen(
        self,
        df: DataFrame,
        value: Column,
        id_col: str,
        broadcast_rows: int = BROADCAST_ROWS,
    ) -> DataFrame:
        """Probe each non-null ``value``, returning its unique ``id_col`` and ``maybe_known``."""
        probes = self._place(df, value, self.word_count).select(
            id_col, "_word", "_mask"
        )
        joined = look_up(
            probes,
            self.words,
            "_word",
            right_rows=self.word_count,
            spread_by=id_col,
            broadcast_rows=broadcast_rows,
        )
        return joined.selectExpr(id_col, "(_bits & _mask) <=> _mask AS maybe_known")

    @classmethod
    def _place(cls, df: DataFrame, value: Column, word_count: int) -> DataFrame:
        # Each 6-bit chunk of a second hash selects one of the word's 64 bits.
        bit_exprs = (
            f"shiftleft(1L, int((_mix >> {6 * n}) & 63))"
            for n in range(cls._BITS_PER_VALUE)
        )
        return (
            df.filter(value.isNotNull())
            .withColumn("_hash", F.xxhash64(value))
            .withColumn("_mix", F.xxhash64("_hash"))
            .withColumn("_word", F.pmod("_hash", F.lit(word_count)))
            .withColumn("_mask", F.expr(" | ".join(bit_exprs)))
        )
