"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark operations.

Each input partition starts as one run of digests. At each level, ``fan_in`` adjacent runs are shuffled and
merged in digest order, as in a binomial tree of that degree. Only the top-ranked entry per text advances,
so even a text with millions of duplicates contributes at most ``fan_in`` entries to a merge.

A plain tree reduction would end with all digests in one task. Here each merged run is partitioned by digest, so
the last level has the same parallelism as the first.

To guard against digest collisions, entries merge only if a verification value (the witness) also matches. This is
checked at every level. Finding duplicates does not shuffle the texts unless they are used as the witness.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchtally.llm.corpus import SPACE, id_order, text_or_empty, row_struct
from branchtally.operators.columns import with_pushdown_barrier
from branchtally.operators.lookup import lookup
from branchtally.sources.scratch import materialize


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, f"{SPACE}+", "")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class ExactMatch:
    """Exact match criteria. The 64-bit ``digest`` is the normalised text's sort key, and ``witness`` verifies a match.

    Use ``witness=lambda text: text`` to verify matches against the texts themselves.
    """

    normalize: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = F.xxhash64
    witness: Callable[[Column], Column] = sha256


def exact_duplicates(
    documents: DataFrame, match: ExactMatch = ExactMatch(), fan_in: int = 16
) -> DataFrame:
    """Return ``doc_id``, the group's ``keep_id``, ``group_size``, ``kept`` and ``witness`` for each input row.

    Each group keeps its longest original text, breaking ties by smallest id. Exactly one row per group is kept, even
    if that row is duplicated or has a null id. Null, empty and whitespace-only texts form one group.
    """
    marked = _mark_duplicates(documents, match, fan_in)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_key.witness")


def drop_exact_duplicates(
    documents: DataFrame, match: ExactMatch = ExactMatch(), fan_in: int = 16
) -> DataFrame:
    """Deduplicate documents, returning all columns of the rows that ``exact_duplicates`` keeps."""
    return (
        _mark_duplicates(documents, match, fan_in, row_struct(documents))
        .filter("kept")
        .select("row.*")
    )


def _mark_duplicates(
    documents: DataFrame, match: ExactMatch, fan_in: int, *passthrough_cols: Column
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    texts = documents.select("doc_id", text_or_empty().alias("text"), *passthrough_cols)
    normalized = F.col("normal")
    entries = with_pushdown_barrier(
        texts, {"normal": match.normalize(F.col("text"))}
    ).withColumns(
        {
            "text_key": F.struct(
                match.digest(normalized).alias("digest"),
                match.witness(normalized).alias("witness"),
            ),
            "length": F.length("text"),
            "run": F.spark_partition_id(),
            "entry": F.monotonically_increasing_id(),
        }
    )
    # Materialize so that the run and entry ids stay stable across task retries.
    entries = materialize(entries.drop("text", "normal"), "digests")
    groups = merge_runs(entries, fan_in).filter("copies > 1")
    groups = groups.selectExpr(
        "text_key", "copies", "best.doc_id AS best_id", "best.entry AS best_entry"
    )
    is_unique = F.col("copies").isNull()
    return lookup(
        entries, materialize(groups, "copies"), "text_key", spread_by="entry"
    ).withColumns(
        {
            "keep_id": F.when(is_unique, F.col("doc_id")).otherwise(F.col("best_id")),
            "group_size": F.coalesce("copies", F.lit(1)),
            "kept": is_unique | (F.col("entry") == F.col("best_entry")),
        }
    )


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge the numbered runs into one, with the ``best`` entry and number of ``copies`` for each ``text_key``.

    Spark uses sort-based aggregation for the minimum of a struct. At each level, every map task therefore sorts and
    partially aggregates its run, and every reduce task scans its partition of those runs in digest order.
    """
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"),
        id_order().alias("id_order"),
        "entry",
        "doc_id",
    )
    runs = entries.select(
        "run", "text_key", sort_key.alias("best"), F.lit(1).alias("copies")
    )
    max_run_id = entries.agg(F.max("run")).first()[0] or 1
    n_merged = 1
    while n_merged <= max_run_id:
        n_merged *= fan_in
        rekeyed = runs.withColumn("run", F.expr(f"run DIV {fan_in}"))
        runs = rekeyed.groupBy("run", "text_key").agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies")
        )
    return runs
