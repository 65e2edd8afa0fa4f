"""Best-fit bin packing in bulk-synchronous supersteps.

Each superstep range-partitions and sorts the pending items together with the gaps (the free space in open bins),
largest first. In that order, each gap is pushed onto a stack and each item pops its successor: the smallest gap
that fits it and is not assigned to an earlier item. The stack depth is a prefix sum, so each row computes its own
*level* from its rank, and an item's gap is the preceding row on the same level. Items competing for the same gap
are on different levels, which resolves conflicts by rank. The gaps are then updated for the next superstep.

Each gap is split into slots the size of the largest pending item that fits, and takes one item per slot, so a bin
of many small items does not need one superstep per item. New bins are opened only as required by a lower bound.

Only the counts per size and range partition are collected to the driver: fewer rows than the number of partitions
plus twice the capacity. A level holds at most two rows per size, and a bin at most ``capacity`` items.
"""

import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchtally.operators.columns import union_all
from branchtally.sources.scratch import Scratch, materialize

_GAP, _WAITING, _PLACED = 0, 1, 2
_NEW_BINS = -1


class _Run(NamedTuple):
    """Consecutive gaps or pending items of the same size within one range partition."""

    sorted_range: int
    first_place: int
    kind: int
    size: int
    count: int


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``bin`` and ``offset`` to each item. Items need a unique ``id`` and a ``size`` from 1 to ``capacity``.

    Bins are numbered from 0 and filled contiguously from offset 0. Ties on size are broken by ascending id.
    """
    null_placement = "bigint(NULL) AS bin", "bigint(NULL) AS offset"
    rows = items.selectExpr(
        f"{_WAITING} AS kind", "bigint(size) AS size", "id", *null_placement
    )
    placements, n_bins = [], 0
    with Scratch() as scratch:
        while True:
            state = scratch.store(_sort_into_ranges(rows), "superstep")
            placements.append(
                state.filter(F.col("kind") == _PLACED).select("id", "bin", "offset")
            )
            active = state.filter(F.col("kind") != _PLACED).drop("bin", "offset")
            runs = _collect_runs(active, capacity)
            if all(run.kind == _GAP for run in runs):
                return materialize(union_all(placements), "placements")

            n_new_bins = _bins_to_open(runs, capacity)
            empty_bins = items.sparkSession.range(
                n_bins, n_bins + n_new_bins
            ).selectExpr(
                f"{_GAP} AS kind",
                f"bigint({capacity}) AS size",
                "id",
                f"{_NEW_BINS} AS sorted_range",
                "id AS place",
            )
            runs.insert(0, _Run(_NEW_BINS, n_bins, _GAP, capacity, n_new_bins))
            n_bins += n_new_bins
            rows = _superstep(active.unionByName(empty_bins), runs, capacity)


def _sort_into_ranges(df: DataFrame) -> DataFrame:
    sort_keys = F.desc("size"), "kind", "id"
    partitioned = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return partitioned.withColumns(
        {
            "sorted_range": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
    )


def _collect_runs(active: DataFrame, capacity: int) -> list[_Run]:
    size = F.when(F.col("size").between(1, capacity), F.col("size")).alias("size")
    counts = active.groupBy("sorted_range", "kind", size).agg(
        F.min("place").alias("first_place"), F.count("*")
    )
    runs = [
        _Run(partition_id, start, kind, size, count)
        for partition_id, kind, size, start, count in counts.collect()
    ]
    if any(run.size is None for run in runs):
        raise ValueError(f"Every size must be between 1 and {capacity}.")
    return sorted(runs)


def _bins_to_open(runs: list[_Run], capacity: int) -> int:
    """Return a lower bound on the number of new bins needed, based on the volume and count of pending items.

    Items over half the capacity are handled first, then those over a quarter, so smaller items can fill their gaps.
    """
    gaps, pending = Counter(), Counter()
    for run in runs:
        (gaps if run.kind == _GAP else pending)[run.size] += run.count
    sizes = sorted(pending, reverse=True)
    size_threshold = max(
        bound for bound in (capacity / 2, capacity / 4, 0) if bound < sizes[0]
    )
    n_bins = n_items = volume = 0
    for size in (size for size in sizes if size > size_threshold):
        n_items = n_items + pending[size]
        volume = volume + pending[size] * size
        free = sum(gap * count for gap, count in gaps.items() if gap >= size)
        n_slots = sum(gap // size * count for gap, count in gaps.items())
        n_bins = max(
            n_bins,
            math.ceil((volume - free) / capacity),
            math.ceil((n_items - n_slots) / (capacity // size)),
        )
    return n_bins


def _stack_depths(runs: list[_Run]) -> pa.Table:
    """Compute each run's ``slots`` per gap, its starting stack ``depth``, and the ``floor`` above which it matches.

    A slot is filled if the stack later drops below it, and an item gets a slot if the stack was lower earlier.
    Gaps too small for any pending item are dropped, which closes their bins.
    """
    sizes = sorted({run.size for run in runs if run.kind == _WAITING})
    runs = [run for run in runs if run.size >= sizes[0]]
    slots = [
        run.size // sizes[bisect_right(sizes, run.size) - 1] if run.kind == _GAP else -1
        for run in runs
    ]
    depths = list(
        accumulate((run.count * delta for run, delta in zip(runs, slots)), initial=0)
    )
    prefix_min = list(accumulate(depths, min))
    suffix_min = list(accumulate(depths[::-1], min))[::-1]
    floors = [
        suffix_min[i + 1] if run.kind == _GAP else prefix_min[i]
        for i, run in enumerate(runs)
    ]
    return pa.table(
        {
            **dict(zip(_Run._fields, zip(*runs))),
            "slots": slots,
            "depth": depths[:-1],
            "floor": floors,
        }
    )


def _superstep(active: DataFrame, runs: list[_Run], capacity: int) -> DataFrame:
    """Run one superstep and return the newly placed items, the items still pending, and the remaining gaps."""
    depths = F.broadcast(active.sparkSession.createDataFrame(_stack_depths(runs)))
    ranked = active.join(depths, ["sorted_range", "kind", "size"])
    ranked = ranked.withColumn("depth", F.expr("depth + (place - first_place) * slots"))
    is_gap = F.col("kind") == _GAP
    max_level = F.when(is_gap, F.col("depth") + F.col("slots")).otherwise(
        F.col("depth")
    )
    min_level = F.when(is_gap, F.greatest("depth", "floor") + 1).otherwise(
        F.col("depth")
    )
    unmatched = ranked.filter(max_level <= F.col("floor")).select("kind", "size", "id")

    events = ranked.filter(max_level > F.col("floor")).withColumn(
        "level", F.explode(F.sequence(min_level, max_level))
    )
    events = events.select("kind", "size", "id", "level")
    by_level = Window.partitionBy("level").orderBy(F.desc("size"), "kind")
    pairs = events.withColumns(
        {"bin": F.lag("id").over(by_level), "gap": F.lag("size").over(by_level)}
    ).filter(~is_gap)

    by_bin = Window.partitionBy("bin").orderBy(F.desc("level"))
    free_space = F.col("gap") - F.sum("size").over(by_bin)
    pairs = pairs.withColumns(
        {"room": free_space, "is_last": F.lead("id").over(by_bin).isNull()}
    )
    updates = pairs.selectExpr(f"""stack(
            2,
            {_PLACED}, size, id, bin, {capacity} - room - size,
            {_GAP}, IF(is_last, room, 0), bin, NULL, NULL
        ) AS (kind, size, id, bin, offset)""")
    return union_all([updates.filter("size > 0"), unmatched])
