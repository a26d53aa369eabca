"""Salted and broadcast joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 4_096
MAX_SLICES = 16_384
# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/65,536 of the rows.
MAX_HOT_KEYS = 65_536
# Broadcast row limit for narrow tables (a few integers per row), about 50 MB.
BROADCAST_ROWS = 1_000_000

# Rows sampled per full salt bucket when estimating a key's row count.
_SAMPLES_PER_SLICE = 16


def _find_hot_keys(
    df: DataFrame, key_hash: Column, spread_by: Column | str, slice_rows: int
) -> DataFrame:
    """Find keys with more than roughly ``slice_rows`` rows.

    Returns each key's ``_key_hash`` and salt bucket count, ``_slices``. The estimate affects only
    partitioning, never results. It uses hash-based sampling, so it shuffles very little and is
    deterministic when recomputed.
    """
    one_in_n = max(slice_rows // _SAMPLES_PER_SLICE, 1)
    return (
        df.filter(F.xxhash64(spread_by) % one_in_n == 0)
        .groupBy(key_hash.alias("_key_hash"))
        .agg(F.expr(f"ceil(count(*) * {one_in_n} / {slice_rows}) AS _needed"))
        .filter("_needed > 1")
        .orderBy(F.desc("_needed"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .selectExpr("_key_hash", f"least(_needed, {MAX_SLICES}) AS _slices")
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "inner",
    slice_rows: int = SLICE_ROWS,
    may_broadcast: bool = True,
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)``, salting the hot keys of ``left``.

    Rows with a hot key are assigned to salt buckets by a hash of ``spread_by``, which should have
    high cardinality within the key. Only the matching ``right`` rows are replicated to each bucket.
    Adaptive query execution (AQE) cannot handle the skew when ``right`` comes directly from an
    aggregation, as it usually does here.

    ``left`` is scanned twice, once just for its keys. Spark estimates an exploded table to be the
    size of its source, so disable ``may_broadcast`` if either side has been exploded.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', got {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    left_hash = F.xxhash64(*join_keys)
    right_hash = F.xxhash64(
        *(F.col(key).try_cast(left_types[key]) for key in join_keys)
    )
    hot_keys = F.broadcast(_find_hot_keys(left, left_hash, spread_by, slice_rows))
    num_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, key_hash: Column, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_slices")

    salted_left = add_salt(left, left_hash, F.pmod(F.xxhash64(spread_by), num_buckets))
    salted_right = add_salt(
        right, right_hash, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    if not may_broadcast:
        salted_right = salted_right.hint("merge")
    return salted_left.join(salted_right, [*join_keys, "_salt"], how).drop("_salt")


def look_up(
    left: DataFrame,
    right: DataFrame,
    on: str,
    *,
    right_rows: int,
    spread_by: Column | str,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left join to a narrow lookup table of known size: broadcast if small, salted otherwise."""
    if right_rows <= broadcast_rows:
        return left.join(F.broadcast(right), on, "left")
    return skew_join(left, right, on, spread_by=spread_by, how="left")
