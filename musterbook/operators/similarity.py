"""All pairs of texts within two edits of each other, found without comparing all pairs.

Cut the shorter text of a pair into segments. Two edits touch at most two of them, so the rest
reappear in the longer text: unmoved before the first touched segment, moved by the difference
in length after the second, and moved by at most one in between. Every text is therefore filed
under what is left without each two of its segments, and looks for what it would have in those
places. Only texts that meet under such a signature are compared, and no pair is missed. The
idea follows Pass-Join (Li, Deng, Wang and Feng, 2011).

In a crowded block, many names may share all but two segments. Unless they are very long, texts
there meet under what is left without any one or two characters, which only near matches share.
Very long texts that crowd one signature are told apart in the same way, by the segments left out.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.skew import look_up, skew_join
from musterbook.workspace import materialise

MAX_EDITS = 2

# Segments keep a third of the text in small blocks, where signatures need only be cheap, and
# three quarters in crowded ones.
_FEW_SEGMENTS = 3
_MANY_SEGMENTS = 8
CROWDED_BLOCK = 64
# The ways to leave out two characters grow with the square of the length.
_LONG_TEXT = 24

# The joins here multiply rows, so hot keys are sliced finely and no size estimate is trusted.
_join = partial(skew_join, slice_rows=256, may_broadcast=False)

_Layout = dict[str, int]
_Layouts = Callable[[int], Iterator[_Layout]]


def _index_layouts(parts: int) -> Iterator[_Layout]:
    for first, second in combinations(range(parts), 2):
        yield {
            "parts": parts,
            "first": first,
            "second": second,
            "longer_by": 0,
            "moved_by": 0,
        }


def _probe_layouts(parts: int) -> Iterator[_Layout]:
    for layout in _index_layouts(parts):
        has_middle = layout["second"] > layout["first"] + 1
        for longer_by in range(MAX_EDITS + 1):
            moves = [move for move in (-1, 0, 1) if abs(longer_by - move) <= 1]
            for moved_by in moves if has_middle else [0]:
                yield {**layout, "longer_by": longer_by, "moved_by": moved_by}


def _segment_deletion_signatures(texts: DataFrame, layouts: _Layouts) -> DataFrame:
    """Each text once per layout, with a ``signature`` of its block and of what the layout keeps."""
    schema = (
        "array<struct<parts int, first int, second int, longer_by int, moved_by int>>"
    )
    few, many = (
        F.from_json(F.lit(json.dumps(list(layouts(parts)))), schema)
        for parts in (_FEW_SEGMENTS, _MANY_SEGMENTS)
    )

    def start_of(segment: str) -> str:
        return f"int(bigint({segment}) * (size - cut.longer_by) DIV cut.parts)"

    middle_start = start_of("cut.first + 1")
    signature = f"""xxhash64(
        block, size - cut.longer_by, cut.first, cut.second,
        substr(text, 1, {start_of("cut.first")}),
        substr(text, 1 + {middle_start} + cut.moved_by, {start_of("cut.second")} - {middle_start}),
        substr(text, 1 + {start_of("cut.second + 1")} + cut.longer_by))"""
    first_start = start_of("cut.first")
    second_start = f"{start_of('cut.second')} + cut.moved_by"
    left_out = f"""concat(
        substr(text, 1 + {first_start}, {middle_start} + cut.moved_by - {first_start}),
        substr(text, 1 + {second_start},
               {start_of("cut.second + 1")} + cut.longer_by - ({second_start})))"""
    cut = texts.withColumn(
        "cut", F.explode(F.when(F.col("is_crowded"), many).otherwise(few))
    )
    return cut.selectExpr(
        "block", "text", f"{signature} AS signature", f"{left_out} AS left_out"
    )


def _character_deletion_signatures(signed: DataFrame) -> DataFrame:
    """Refine each ``signature`` by what is ``left_out`` of it, less any two of its characters.

    A place past the end takes none away, so a row with nothing left out stays one row.
    """
    before = "substr(left_out, 1, first - 1)"
    after = "substr(left_out, second + 1)"
    rest = f"concat({before}, substr(left_out, first + 1, second - first - 1), {after})"
    return (
        signed.withColumn("size", F.length("left_out"))
        .selectExpr("*", "explode(sequence(1, size + 1)) AS first")
        .selectExpr(
            "*", "explode(sequence(first + 1, greatest(first, size) + 1)) AS second"
        )
        .selectExpr("block", "text", f"xxhash64(signature, {rest}) AS signature")
    )


def _find_hot_signatures(sized: DataFrame) -> DataFrame:
    """The signatures that have more long texts than refining gives each of them signatures."""
    long = sized.filter(f"is_crowded AND size >= {_LONG_TEXT}")
    return (
        _segment_deletion_signatures(long, _index_layouts)
        .groupBy("signature")
        .agg(F.expr("2 * count(*) > pow(max(length(left_out)) + 2, 2) AS is_overfull"))
        .filter("is_overfull")
    )


def _generate_signatures(
    sized: DataFrame, layouts: _Layouts, overfull: DataFrame, crowds: int
) -> DataFrame:
    """All signatures. A text that is only just long gets both kinds, to meet shorter ones too."""
    by_segment = _segment_deletion_signatures(
        sized.filter(f"NOT is_crowded OR size >= {_LONG_TEXT}"), layouts
    )
    marked = look_up(
        by_segment, overfull, "signature", right_rows=crowds, spread_by="text"
    )
    whole = sized.filter(f"is_crowded AND size < {_LONG_TEXT + MAX_EDITS}")
    return _character_deletion_signatures(
        marked.selectExpr(
            "block", "text", "signature", "IF(is_overfull, left_out, '') AS left_out"
        ).union(whole.selectExpr("block", "text", "xxhash64(block)", "text"))
    )


def _find_similar_texts(texts: DataFrame) -> DataFrame:
    """Each pair of different ``text`` and ``other_text`` within reach, once, with ``distance``.

    A signature that two blocks happen to share is harmless: rows are found by block and text.
    """
    sized = texts.withColumn("size", F.length("text"))
    overfull = materialise(_find_hot_signatures(sized))
    signed = partial(
        _generate_signatures, sized, overfull=overfull, crowds=overfull.count()
    )
    filed = signed(_index_layouts).selectExpr("signature", "text AS other_text")
    seeking = signed(_probe_layouts)
    return (
        _join(seeking, filed, "signature", spread_by="text")
        .filter("(length(text), text) > (length(other_text), other_text)")
        .withColumn("distance", F.levenshtein("text", "other_text", MAX_EDITS))
        .filter("distance > 0")
        .select("block", "text", "other_text", "distance")
        .distinct()
    )


def find_similar_pairs(
    rows: DataFrame,
    position: str,
    text: str,
    block: Sequence[str],
    crowded_block: int = CROWDED_BLOCK,
) -> DataFrame:
    """Pairs of rows, ``left`` below ``right``, whose ``text`` is at most two edits apart.

    The rows must agree, without nulls, in the ``block`` columns. Equal texts are matched as one
    and expanded to their rows last, so copies cost no more than the pairs that they produce.
    """
    entries = materialise(
        rows.dropna(subset=[text, *block]).select(
            F.col(position).alias("id"),
            F.struct(*block).alias("block"),
            F.col(text).alias("text"),
        )
    )
    blocks = entries.groupBy("block").agg(
        F.count("*").alias("rows"), F.min("id").alias("lowest")
    )
    # From here on a block goes by its lowest id, which is cheaper to copy to every signature.
    members = materialise(
        skew_join(
            entries, blocks.filter("rows > 1"), "block", spread_by="id"
        ).selectExpr(
            "id", "lowest AS block", "text", f"rows > {crowded_block} AS is_crowded"
        )
    )

    # The texts look small to adaptive execution, which cannot foresee their many signatures.
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    texts = members.select("block", "text", "is_crowded").distinct()
    texts = materialise(texts.repartition(tasks, "text", "block"))
    same = texts.selectExpr("block", "text", "text AS other_text", "0 AS distance")
    matches = _find_similar_texts(texts).union(same)
    halves = materialise(_join(members, matches, ["block", "text"], spread_by="id"))
    others = members.selectExpr("block", "text AS other_text", "id AS other_id")
    return (
        _join(halves, others, ["block", "other_text"], spread_by="id")
        .filter("distance > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS left", "greatest(id, other_id) AS right", "distance"
        )
    )
