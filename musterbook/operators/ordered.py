"""Window calculations over ordered groups that are too large for one task.

A regular window sorts each group in a single task. Here each group is first range-partitioned
into consecutive slices, and the window runs over each slice. Slice boundaries are rows sampled by
hash, so they follow the data distribution and are deterministic across retries. They affect only
how the work is partitioned, never the result.

In all functions ``order`` must be unique within a group, and null is a regular key value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.draws import RowRandomizer
from musterbook.operators.reshape import with_columns_evaluated_once
from musterbook.operators.skew import SLICE_ROWS

_SEARCH_STEPS = 14
# Caps the number of broadcast boundaries across all groups. With more data the slices grow instead.
MAX_CUTS = 2**_SEARCH_STEPS - 1
_LANES = 128


def _with_sort_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    group_key = F.struct(*keys) if keys else F.lit(0)
    return rows.withColumns({"_group": group_key, "_place": F.struct(*order)})


def _sample_slice_boundaries(keyed_rows: DataFrame, slice_rows: int) -> DataFrame:
    """Sample about one row in ``slice_rows`` in parallel, returning at most ``MAX_CUTS`` rows."""
    randomizer = RowRandomizer(F.struct("_group", "_place"))
    bucket_window = Window.partitionBy(randomizer.below("lane", _LANES)).orderBy(
        "_draw", "_group", "_place"
    )
    return (
        keyed_rows.select("_group", "_place", randomizer.fraction("cut").alias("_draw"))
        .filter(F.col("_draw") < 1 / slice_rows)
        .withColumn("_rank", F.row_number().over(bucket_window))
        .filter(F.col("_rank") <= MAX_CUTS // _LANES)
    )


def assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``_group``, the sort key ``_place``, the ``_slice`` index and the ``_ends_slice`` flag."""
    keyed_rows = _with_sort_keys(rows, keys, order)
    sampled = _sample_slice_boundaries(keyed_rows, slice_rows)
    boundaries = F.sort_array(F.collect_list("_place")).alias("_cuts")
    if keys:
        keyed_rows = keyed_rows.join(
            F.broadcast(sampled.groupBy("_group").agg(boundaries)), "_group", "left"
        )
    else:
        keyed_rows = keyed_rows.withColumn("_cuts", sampled.agg(boundaries).scalar())

    # Binary search for the number of boundaries before the row, unrolled to stay in generated code.
    keyed_rows = keyed_rows.withColumn("_low", F.lit(0))
    for stride in (2**power for power in reversed(range(_SEARCH_STEPS))):
        step_expr = f"_low + IF(get(_cuts, _low + {stride - 1}) < _place, {stride}, 0)"
        keyed_rows = keyed_rows.withColumn("_low", F.expr(step_expr))
    # Evaluate once, or Catalyst would inline the steps into each other to trace a join key's lineage.
    is_boundary = F.expr("get(_cuts, _low) <=> _place")
    return with_columns_evaluated_once(
        keyed_rows, _slice=F.col("_low"), _ends_slice=is_boundary
    ).drop("_cuts", "_low")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    slice_rows: int = SLICE_ROWS,
    **values: Column | str,
) -> DataFrame:
    """Add each of ``values`` from the previous row in the group, like ``lag``."""
    return _with_lag_or_lead(rows, keys, order, slice_rows, values, ahead=False)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    slice_rows: int = SLICE_ROWS,
    **values: Column | str,
) -> DataFrame:
    """Add each of ``values`` from the next row in the group, like ``lead``."""
    return _with_lag_or_lead(rows, keys, order, slice_rows, values, ahead=True)


def _with_lag_or_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: int,
    values: dict[str, Column | str],
    ahead: bool,
) -> DataFrame:
    # Replicate each boundary row into the next slice, so one shuffle co-locates every row with both
    # of its neighbours. Then keep the copy that shares a slice with the required neighbour.
    overlapping = assign_slices(rows, keys, order, slice_rows).withColumn(
        "_visits",
        F.expr("explode(IF(_ends_slice, array(_slice, _slice + 1), array(_slice)))"),
    )
    window = Window.partitionBy(*keys, "_visits").orderBy(*order)
    shift = F.lead if ahead else F.lag
    keep_condition = (
        "_visits = _slice + int(_ends_slice)" if ahead else "_visits = _slice"
    )
    return (
        overlapping.withColumns(
            {name: shift(value).over(window) for name, value in values.items()}
        )
        .filter(keep_condition)
        .drop("_group", "_place", "_slice", "_ends_slice", "_visits")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> RunningAggregate:
        return cls(
            value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def count(cls) -> RunningAggregate:
        return cls.sum(F.lit(1))

    @classmethod
    def min(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    slice_rows: int = SLICE_ROWS,
    slice_by: Column | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add each measure up to and including the current row, and per group as ``<name>_overall``.

    Without ``keys`` the whole table is one group. Only the per-slice totals, at most
    ``MAX_CUTS + 1`` rows per group, are shuffled to a single task. Callers that can split the order
    into a bounded number of slices can pass the slice index as ``slice_by`` to save a scan.
    """
    if slice_by is None:
        sliced = assign_slices(rows, keys, order, slice_rows)
    else:
        sliced = _with_sort_keys(rows, keys, order).withColumn("_slice", slice_by)
    group_window = Window.partitionBy("_group")
    preceding_slices_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("_slice", "_group")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    slice_totals = []
    offset_columns = []
    running_columns = {}
    for name, measure in measures.items():
        slice_totals.append(measure.aggregate(measure.value).alias(name))
        offset_columns.append(
            measure.aggregate(name).over(preceding_slices_window).alias(name)
        )
        offset_columns.append(
            measure.aggregate(name).over(group_window).alias(f"{name}_overall")
        )
        running_in_slice = measure.aggregate(measure.value).over(running_window)
        running_columns[name] = measure.combine(F.col(name), running_in_slice)

    offsets = (
        sliced.groupBy("_group", "_slice")
        .agg(*slice_totals)
        .select("_group", "_slice", *offset_columns)
    )
    return (
        sliced.join(offsets, ["_slice", "_group"], "left")
        .withColumns(running_columns)
        .drop("_group", "_place", "_slice", "_ends_slice")
    )
