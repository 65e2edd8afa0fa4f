"""Exact prefix filtering to find which texts in different clusters can still be similar.

Shingles are ordered globally, rarest first. Two similar texts overlap so much that their first common shingle falls
within a *prefix* of about a fifth of each (Chaudhuri, Ganti and Kaushik, 2006). Only texts that share a prefix shingle
need comparing, and a shingle confined to one cluster cannot produce a new edge. A text that merely shares a passage
is pruned entirely, and a heavily edited copy is compared only with the few copies that share one of its edits.

Each block of texts shuffles its per-shingle statistics to hash partitions, then receives the global totals.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.llm import arrays
from branchtally.llm.order_minhash import OrderMinHash
from branchtally.sources.scratch import Scratch

BLOCK_SHINGLES = 250_000

# Statistics on the nodes containing a shingle: their count, a hash of the node set, and their min and max cluster id.
_SHINGLE_STATS_DTYPE = np.dtype(
    [
        ("shingle", "<u8"),
        ("holders", "<i8"),
        ("group", "<i8"),
        ("low", "<i8"),
        ("high", "<i8"),
    ]
)
_AGGREGATORS = {
    "holders": np.add,
    "group": np.bitwise_xor,
    "low": np.minimum,
    "high": np.maximum,
}


def prefix_groups(
    texts: DataFrame, method: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Return one row per ``node`` and candidate ``group``, with the node's cluster ``root`` and ``length``.

    Any two similar texts in different clusters share a group. Shingles that occur in the same nodes form one group.
    """
    texts = scratch.store(texts, "crowd")
    num_partitions = math.ceil(
        (texts.agg(F.sum("length")).first()[0] or 1) / BLOCK_SHINGLES
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(num_partitions))
    ).groupBy("block")
    stats_schema = "sender long, tallies binary"
    partial_stats = blocks.applyInArrow(
        lambda block: _emit_shingle_stats(block, method, num_partitions),
        f"slice long, {stats_schema}",
    )
    global_stats = scratch.store(
        partial_stats.groupBy("slice").applyInArrow(
            _reduce_shingle_stats, stats_schema
        ),
        "tallies",
    )
    cogrouped = blocks.cogroup(global_stats.groupBy("sender"))
    schema = "group long, node long, root long, length long"
    return cogrouped.applyInArrow(
        lambda block, totals: _build_prefixes(block, totals, method), schema
    )


def _aggregate_by_shingle(tallies: np.ndarray) -> np.ndarray:
    """Aggregate the statistics into one record per shingle, sorted by shingle."""
    tallies = tallies[np.argsort(tallies["shingle"])]
    starts = arrays.run_bounds(tallies["shingle"])[:-1]
    totals = tallies[starts]
    for name, aggregator in _AGGREGATORS.items():
        totals[name] = aggregator.reduceat(tallies[name], starts)
    return totals


def _emit_shingle_stats(
    block: pa.Table, method: OrderMinHash, num_partitions: int
) -> pa.Table:
    shingles = method.shingles(block["text"])
    nodes = block["node"].to_numpy()
    stats = np.ones(len(shingles.labelled), _SHINGLE_STATS_DTYPE)
    stats["shingle"] = shingles.labelled
    stats["group"] = np.repeat(
        arrays.combine_hashes(nodes, nodes + 1).view(np.int64), shingles.counts
    )
    stats["low"] = stats["high"] = np.repeat(block["root"].to_numpy(), shingles.counts)
    stats = _aggregate_by_shingle(stats)

    partition_ids = (stats["shingle"] % np.uint64(num_partitions)).astype(np.int64)
    order = np.argsort(partition_ids)
    offsets = arrays.run_bounds(partition_ids[order])
    return pa.table(
        {
            "slice": partition_ids[order[offsets[:-1]]],
            "sender": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "tallies": arrays.to_binary(stats[order], offsets),
        }
    )


def _reduce_shingle_stats(reports: pa.Table) -> pa.Table:
    """Return, for each source block (``sender``), the totals for its shingles that occur in multiple clusters."""
    stats, offsets = arrays.from_binary(reports["tallies"], _SHINGLE_STATS_DTYPE)
    totals = _aggregate_by_shingle(stats)
    totals = totals[np.searchsorted(totals["shingle"], stats["shingle"])]
    is_cross_cluster = totals["low"] != totals["high"]
    serialized = arrays.to_binary(
        totals[is_cross_cluster], arrays.counts_to_offsets(is_cross_cluster)[offsets]
    )
    return pa.table({"sender": reports["sender"], "tallies": serialized})


def _build_prefixes(
    block: pa.Table, global_stats: pa.Table, method: OrderMinHash
) -> pa.Table:
    shingles = method.shingles(block["text"])
    totals = _aggregate_by_shingle(
        arrays.from_binary(global_stats["tallies"], _SHINGLE_STATS_DTYPE)[0]
    )
    is_cross_cluster = np.isin(shingles.labelled, totals["shingle"])
    stats = totals[
        np.searchsorted(totals["shingle"], shingles.labelled[is_cross_cluster])
    ]
    counts = shingles.count_per_text(is_cross_cluster)
    text_indices = np.repeat(np.arange(len(block)), counts)
    rarest_first = np.lexsort((stats["group"], stats["holders"], text_indices))
    prefix_lengths = np.maximum(counts - method.matches_needed(shingles.counts) + 1, 0)
    prefixes = rarest_first[
        arrays.concat_ranges(arrays.counts_to_offsets(counts)[:-1], prefix_lengths)
    ]
    text_indices, groups = np.unique(
        [text_indices[prefixes], stats["group"][prefixes]], axis=1
    )
    return (
        block.select(["node", "root", "length"])
        .take(text_indices)
        .add_column(0, "group", pa.array(groups))
    )
