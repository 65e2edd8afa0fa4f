"""Near-duplicate detection: Order MinHash finds candidates, and banded alignment verifies them.

Exact duplicates are first collapsed into one *node*. Nodes are bucketed by sketch, the most central member of each
bucket is chosen as its *hub*, and buckets with the same hub form a *cell*. A cell that fits in one task is verified there.

An oversized cell is split into blocks with the hub replicated to each, which connects a large near-duplicate cluster in
linear time. The remaining comparisons are also exact. A prefix filter regroups the members of oversized cells into much
smaller cells, where the nodes outside the largest cluster are compared with all others, block by block. No
candidate is dropped, and no table of pairs is materialized.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchtally.llm import arrays
from branchtally.llm.components import connected_components
from branchtally.llm.corpus import integer_range, id_order, text_or_empty, row_struct
from branchtally.llm.order_minhash import OrderMinHash
from branchtally.llm.prefix_filter import BLOCK_SHINGLES, prefix_groups
from branchtally.operators.lookup import lookup
from branchtally.sources.scratch import Scratch, materialize, eager_shuffle_cleanup


def near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash(), block_texts: int = 96
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    A cluster is a connected component of similar documents, and its ``class_id`` is its smallest id. Exactly one row
    with that id is kept per cluster, even if the row is duplicated or all ids are null. Null, empty and blank
    texts form one cluster. ``block_texts`` controls the size of the candidate verification tasks.
    """
    sketches = materialize(_compute_sketches(documents, method), "sketches")
    clusters = _find_duplicate_clusters(documents, sketches, method, block_texts)
    is_singleton = F.col("class_size").isNull()
    return lookup(sketches, clusters, "digest", spread_by="entry").select(
        "doc_id",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (is_singleton | (F.col("entry") == F.col("keeper.entry"))).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash(), block_texts: int = 96
) -> DataFrame:
    """Return the row with the smallest id from each ``near_duplicates`` cluster, with all its columns."""
    with Scratch() as scratch:
        clusters = _find_duplicate_clusters(
            documents,
            scratch.store(_compute_sketches(documents, method), "sketches"),
            method,
            block_texts,
        )
    rows = documents.select(
        _digest(), id_order().alias("id_order"), row_struct(documents)
    )
    distinct_rows = rows.groupBy("digest").agg(F.min_by("row", "id_order").alias("row"))
    return distinct_rows.join(
        clusters.filter("digest != keeper.digest"), "digest", "left_anti"
    ).select("row.*")


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def _compute_sketches(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), _digest(), text_or_empty().alias("text")
    )
    sketches = texts.mapInArrow(
        partial(_sketch_batches, method),
        "doc_id long, digest binary, length long, buckets array<long>",
    )
    return sketches.withColumn("entry", F.monotonically_increasing_id())


def _sketch_batches(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.split_into_blocks(batches, 1 << 20):
        shingles = method.shingles(block["text"])
        offsets = np.arange(len(block) + 1) * method.sketches
        buckets = pa.ListArray.from_arrays(offsets, method.buckets(shingles).ravel())
        yield pa.record_batch(
            [*block.columns[:2], shingles.counts, buckets],
            ["doc_id", "digest", "length", "buckets"],
        )


def _find_duplicate_clusters(
    documents: DataFrame, sketches: DataFrame, method: OrderMinHash, block_texts: int
) -> DataFrame:
    """Return the representative (``keeper``) and ``class_size`` for each ``digest`` in a multi-row cluster."""
    with Scratch() as scratch, eager_shuffle_cleanup(documents.sparkSession):
        nodes = sketches.groupBy("digest").agg(
            F.min(
                F.struct(id_order().alias("id_order"), "digest", "entry", "doc_id")
            ).alias("earliest"),
            F.count("*").alias("copies"),
            F.first("length").alias("length"),
            F.first("buckets").alias("buckets"),
        )
        nodes = scratch.store(
            nodes.withColumn("node", F.col("earliest.entry")), "nodes"
        )
        members = scratch.store(_build_candidate_cells(nodes, scratch), "cells")
        texts = scratch.store(
            _join_texts(documents, nodes.join(members, "node", "left_semi")),
            "candidates",
        )
        components = _verify_candidates(members, texts, method, block_texts, scratch)

        clustered_nodes = _with_roots(
            nodes.select("node", "digest", "earliest", "copies"), components
        )
        clusters = clustered_nodes.groupBy("root").agg(
            F.min("earliest").alias("keeper"), F.sum("copies").alias("class_size")
        )
        clusters = _join_group_summary(
            clustered_nodes, clusters.filter("class_size > 1"), "root", scratch
        ).filter("class_size > 1")
        return materialize(clusters.select("digest", "keeper", "class_size"), "classes")


def _join_group_summary(
    nodes: DataFrame, summary: DataFrame, join_key: str, scratch: Scratch
) -> DataFrame:
    """Join nodes to their group's summary. One cluster may be a third of the corpus, so large groups are salted."""
    return lookup(nodes, scratch.store(summary, join_key), join_key, spread_by="node")


def _build_candidate_cells(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``node`` and ``length`` of each ``cell`` member. A cell's id is that of its hub, itself a member.

    A cluster's original text appears in more of its large buckets than any copy does, so it becomes the hub.
    """
    entries = nodes.select("node", "length", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = scratch.store(
        _join_group_summary(entries, bucket_sizes, "bucket", scratch).filter(
            "size > 1"
        ),
        "buckets",
    )
    node_window = Window.partitionBy("node")
    centrality = F.struct(
        F.sum("size").over(node_window), F.bit_xor("bucket").over(node_window), "node"
    )
    hubs = (
        collisions.withColumn("centrality", centrality)
        .groupBy("bucket")
        .agg(F.max("centrality")["node"].alias("cell"))
    )
    return (
        _join_group_summary(collisions, hubs, "bucket", scratch)
        .select("cell", "node", "length")
        .distinct()
    )


def _join_texts(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up each node's text. The join key includes the id to avoid skew from heavily duplicated texts."""
    texts = documents.select(
        _digest(), id_order().alias("id_order"), text_or_empty().alias("text")
    )
    node_keys = nodes.select("node", "digest", "earliest.id_order")
    return (
        texts.join(node_keys, ["digest", "id_order"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    method: OrderMinHash,
    block_texts: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected components of the similar pairs within cells."""
    members = members.withColumns(
        {"root": F.col("node"), "probe": F.expr("node = cell")}
    )
    members = _with_grid(members, block_texts, scratch)
    components = connected_components(
        _link_similar_pairs(members, texts, method), scratch
    )

    candidates = members.filter("columns > 1").select("node", "length").distinct()
    if candidates.isEmpty():
        return components
    candidates = prefix_groups(
        _with_roots(candidates, components).join(texts, "node"), method, scratch
    )
    candidates = scratch.store(
        candidates.withColumnRenamed("group", "cell"), "prefix-groups"
    )
    largest_clusters = (
        candidates.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(F.expr("max_by(root, (count, root)) AS core"))
    )
    candidates = _join_group_summary(
        candidates, largest_clusters, "cell", scratch
    ).withColumn("probe", F.expr("root != core"))
    if candidates.filter("probe").isEmpty():
        return components
    edges = _link_similar_pairs(
        _with_grid(candidates, block_texts, scratch), texts, method
    )
    return connected_components(components.unionByName(edges), scratch)


def _with_grid(members: DataFrame, block_texts: int, scratch: Scratch) -> DataFrame:
    """Add the number of blocks for each cell's probes (``rows``) and for all its members (``columns``)."""

    def count_blocks(condition: Column) -> Column:
        text_count = F.count_if(condition)
        shingle_count = F.sum(F.when(condition, F.col("length")))
        return F.ceil(
            F.greatest(text_count / block_texts, shingle_count / BLOCK_SHINGLES)
        ).cast("int")

    grids = members.groupBy("cell").agg(
        count_blocks(F.col("probe")).alias("rows"),
        count_blocks(F.lit(True)).alias("columns"),
    )
    members = _join_group_summary(
        members, grids.filter("rows != 1 OR columns != 1"), "cell", scratch
    )
    return members.fillna(1, ["rows", "columns"]).filter("rows > 0")


def _link_similar_pairs(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Compare each cell's probes with all its members, and return edges between their clusters.

    Each tile pairs one block of probes with one block of members.
    """
    member_texts = members.join(texts, "node")
    node_row, node_column = (
        F.pmod(F.hash("node"), F.col(axis)) for axis in ("rows", "columns")
    )
    member_tiles = F.transform(
        integer_range(0, F.col("rows")), lambda row: F.array(row, node_column)
    )
    probe_columns = F.array_remove(
        integer_range(0, F.when(F.col("probe"), F.col("columns"))), node_column
    )
    probe_tiles = F.transform(probe_columns, lambda column: F.array(node_row, column))
    tiles = member_texts.select(
        "cell",
        F.explode(F.concat(member_tiles, probe_tiles)).alias("tile"),
        "root",
        "probe",
        "text",
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probe", "descending")])
        old_roots = tile["root"].to_numpy()
        new_roots = method.merge_classes(method.shingles(tile["text"]), old_roots)
        return pa.table(
            {
                "node": old_roots[old_roots != new_roots],
                "root": new_roots[old_roots != new_roots],
            }
        )

    return tiles.groupBy("cell", "tile").applyInArrow(
        find_tile_edges, "node long, root long"
    )
