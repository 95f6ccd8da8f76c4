"""Distributed joins of two tables of vectors on Euclidean distance.

Space is cut into cells along the dimensions in which the rows spread most, one radius wide, so everything within the
radius of a row lies in its own cell or a neighbouring one. The rows of a crowded cell are dealt out in blocks, and
every pair of blocks is compared in a task of its own. Neither side is collected or broadcast, and no task holds more
than one block of each side, however close together the rows lie.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.session import default_partitions, reliable

AXES, SEEN_ROWS = 2, 2000
LEFT_BLOCK, RIGHT_BLOCK = 1 << 14, 1 << 15


def spread_axes(rows: DataFrame, radius: float) -> list[int]:
    """The few dimensions of ``features`` that spread the rows over the most cells, or none if all rows lie close.

    Judged by a few rows, as any choice gives the same pairs, only with more or fewer comparisons.
    """
    seen = np.array([r["features"] for r in rows.select("features").limit(SEEN_ROWS).collect()], np.float64)
    if not len(seen):
        return []
    spread = seen.std(axis=0)
    return [int(i) for i in np.argsort(-spread, kind="stable")[:AXES] if spread[i] > radius]


def _cell(features: str, axes: list[int], radius: float, shift: tuple[int, ...]) -> Column:
    # A little wider than the radius, so that rounding never puts a neighbour two cells away.
    size = radius * (1 + 1e-9)
    return F.concat_ws(",", *[(F.floor(F.get(F.col(features), i) / size) + s).cast("string") for i, s in zip(axes, shift)])


def in_range(left: DataFrame, right: DataFrame, group: str, radius: float,
             compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> tuple[DataFrame, bool]:
    """Apply ``compare`` to blocks of ``left`` and ``right`` rows that together hold every pair within ``radius``.

    Both sides have ``group``, ``point_id`` and ``features`` of one width; only rows of the same group meet. The second
    value says whether each left row met all right rows near it in one call; otherwise in several.
    """
    axes = spread_axes(left, radius) if radius > 0 else []
    left = left.withColumn("cell", _cell("features", axes, radius, (0,) * len(axes)))
    around = [_cell("features", axes, radius, s) for s in itertools.product((-1, 0, 1), repeat=len(axes))]
    # New names for the same columns, as both sides can come from one table.
    right = right.select(*[F.col(c).alias(c) for c in right.columns], F.explode(F.array(*around)).alias("cell"))

    def blocks(side: DataFrame, size: int, name: str) -> DataFrame:
        return side.groupBy(group, "cell").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    sizes = reliable(blocks(left, LEFT_BLOCK, "left_blocks").join(blocks(right, RIGHT_BLOCK, "right_blocks"), [group, "cell"]))
    whole = (sizes.agg(F.max("right_blocks")).first()[0] or 1) == 1

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("point_id"), F.col(f"{own}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return (side.join(sizes, [group, "cell"]).withColumn(f"{own}_block", place).withColumn(f"{other}_block", every)
                .drop("left_blocks", "right_blocks").repartition(default_partitions(left.sparkSession), *keys))

    # Dealt out explicitly, as blocks are few bytes but much work, and Spark would merge them into one task.
    keys = [group, "cell", "left_block", "right_block"]
    pairs = dealt(left, "left", "right").groupBy(*keys).cogroup(dealt(right, "right", "left").groupBy(*keys))
    return pairs.applyInArrow(compare, schema), whole
