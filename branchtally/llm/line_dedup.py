"""Deduplication of line blocks by pairwise document alignment.

Documents that share a rare line are likely to overlap. Each document containing a rare line is paired with the first
and the previous document containing it, which finds both the original and the latest revision. A frequent line occurs
in too many documents to sort in one task, so these are paired with the first only. That alone would miss a block of
short lines that first appeared separately, so the shortest runs of lines that are long enough to delete are indexed
like lines, each with its own first document. The number of pairs stays linear in the number of lines.

Each pair is aligned with patience diff, and the common blocks are deleted from the later document. Alignment preserves
order and matches each line once, so moved and repeated blocks are found by matching every occurrence of their runs.
Pairing and alignment use 64-bit line hashes; the texts are needed only to apply the deletions.

Short matches that cannot be coincidental (boilerplate lines and whole documents) need no alignment and are removed
from every document except the first.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from branchtally.llm.alignment import PatienceDiff, covered_positions, shortest_runs
from branchtally.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    SPACE,
    integer_range,
    document_key,
    let,
    text_or_empty,
    row_struct,
)
from branchtally.operators.lookup import lookup
from branchtally.sources.scratch import Scratch, materialize

_PROBES_PER_ROW = 64
_PADDING = " \t\x0b\x0c\r"
_DELETIONS = pa.schema(
    {"id_order": pa.int64(), "text_hash": pa.int64(), "line": pa.int32()}
)


def find_duplicate_lines(
    documents: DataFrame, min_block_chars: int = 50, rare_holders: int = 32
) -> DataFrame:
    """Return ``doc_id``, the zero-based ``deleted_lines`` and the deduplicated ``text`` for each input row.

    Lines are split on ``\\n`` and trimmed for comparison. A line is rare if it occurs in at most ``rare_holders``
    documents. A common block is removed if it has at least ``min_block_chars`` characters. Multiword lines that are
    not rare, and full copies of an earlier non-blank document, are removed regardless of length. Other short matches
    may be coincidental and are kept, as are repeats within a single document.

    A null text stays null, and a text with every line removed becomes empty. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    """
    deduplicated = _deduplicate_lines(documents, min_block_chars, rare_holders)
    return deduplicated.select(
        "row.doc_id",
        F.coalesce("deleted", F.array()).alias("deleted_lines"),
        "row.text",
    )


def drop_duplicate_lines(
    documents: DataFrame, min_block_chars: int = 50, rare_holders: int = 32
) -> DataFrame:
    """Return all rows and columns, with the text deduplicated as in ``find_duplicate_lines``."""
    return _deduplicate_lines(documents, min_block_chars, rare_holders).select("row.*")


def _deduplicate_lines(
    documents: DataFrame, min_block_chars: int, rare_holders: int
) -> DataFrame:
    with Scratch() as scratch:
        fingerprints = scratch.store(
            _fingerprint_documents(documents, min_block_chars), "line-hashes"
        )
        shared_lines = _shared_lines(fingerprints, scratch)
        pair_batches = _batch_alignment_pairs(
            _candidate_pairs(shared_lines, rare_holders), fingerprints, scratch
        )
        duplicates = pair_batches.mapInArrow(
            partial(_align, min_block_chars), "id_order long, text_hash long, line int"
        )
        duplicates = duplicates.union(
            _find_short_duplicates(
                fingerprints, shared_lines, min_block_chars, rare_holders
            )
        )
        deleted_lines = F.sort_array(F.collect_set("line")).alias("deleted")
        deletions = materialize(
            duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(deleted_lines),
            "deleted-lines",
        )

    def apply_deletions(lines: Column) -> Column:
        retained_indices = F.array_except(integer_range(0, F.size(lines)), "deleted")
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    rows = documents.select(*document_key(), row_struct(documents)).join(
        deletions, DOCUMENT_KEY_COLUMNS, "left"
    )
    text = F.when(F.col("deleted").isNull(), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), apply_deletions)
    )
    return rows.withColumn("row", F.col("row").withField("text", text))


def _fingerprint_documents(documents: DataFrame, min_block_chars: int) -> DataFrame:
    """Return each distinct document's ``doc`` key (which sorts earliest first), line ``hashes`` and ``lengths``.

    ``phrases`` flags the multiword lines. ``runs`` holds the ``shortest_runs`` that span multiple lines.
    """

    def build_fingerprint(lines: Column) -> Column:
        return F.struct(
            F.struct(*document_key(), F.size(lines).alias("n_lines")).alias("doc"),
            F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform(lines, lambda line: F.length(line)).alias("lengths"),
            F.transform(lines, lambda line: line.rlike(SPACE)).alias("phrases"),
        )

    trimmed = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    fingerprints = documents.select(
        F.inline(F.array(let(trimmed, build_fingerprint)))
    ).dropDuplicates(["doc"])
    schema = StructType([*fingerprints.schema]).add("runs", ArrayType(LongType()))
    return fingerprints.mapInArrow(partial(_with_runs, min_block_chars), schema)


def _with_runs(
    min_block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = []
        for hashes, lengths in zip(batch["hashes"], batch["lengths"]):
            spans_by_run = shortest_runs(
                _to_int_list(hashes), _to_int_list(lengths), min_block_chars
            )
            runs.append(
                [run for run, spans in spans_by_run.items() if len(spans[0]) > 1]
            )
        yield batch.append_column("runs", pa.array(runs, pa.list_(pa.int64())))


def _shared_lines(fingerprints: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a row per ``doc`` and shared ``line``, with its document frequency (``holders``) and ``first_holder``."""
    # Index the whole text as an extra line, so exact duplicates are paired even if all their lines are frequent.
    match_keys = F.array_append(
        F.array_remove(F.array_distinct("hashes"), F.xxhash64(F.lit(""))),
        F.xxhash64("hashes"),
    )
    postings = fingerprints.select(
        "doc", F.explode(F.concat(match_keys, "runs")).alias("line")
    )
    line_stats = postings.groupBy("line").agg(
        F.count("*").alias("holders"), F.min("doc").alias("first_holder")
    )
    line_stats = scratch.store(line_stats.filter("holders > 1"), "shared-lines")
    return scratch.store(
        lookup(postings, line_stats, "line", spread_by="doc").filter("holders > 1"),
        "holdings",
    )


def _find_short_duplicates(
    fingerprints: DataFrame,
    shared_lines: DataFrame,
    min_block_chars: int,
    rare_holders: int,
) -> DataFrame:
    """Return document keys and line indices for later copies of short boilerplate lines and of short documents."""
    lines = fingerprints.select(
        "doc",
        F.posexplode(F.arrays_zip("hashes", "lengths", "phrases")).alias(
            "place", "own"
        ),
    )
    phrases = lines.filter(
        F.col("own.phrases") & (F.col("own.lengths") < min_block_chars)
    )
    phrases = phrases.select(
        "doc",
        "place",
        F.col("own.hashes").alias("line"),
        F.lit(rare_holders).alias("allowed"),
    )
    char_count = F.aggregate("lengths", F.lit(0), lambda total, length: total + length)
    short_docs = fingerprints.filter(char_count.between(1, min_block_chars - 1)).select(
        "doc", F.xxhash64("hashes").alias("line")
    )
    short_docs = short_docs.select(
        "doc", F.explode(integer_range(0, F.col("doc.n_lines"))), "line", F.lit(1)
    )
    duplicates = phrases.union(short_docs).join(
        shared_lines.filter("doc != first_holder"), ["doc", "line"]
    )
    return duplicates.filter("holders > allowed").select(
        "doc.id_order", "doc.text_hash", "place"
    )


def _candidate_pairs(shared_lines: DataFrame, rare_holders: int) -> DataFrame:
    """Return candidate (``later``, ``earlier``) document pairs. The result may contain duplicates."""
    previous_doc = F.lag("doc").over(Window.partitionBy("line").orderBy("doc"))
    adjacent_pairs = shared_lines.filter(F.col("holders") <= rare_holders).select(
        "doc", previous_doc
    )
    return (
        shared_lines.select("doc", "first_holder")
        .union(adjacent_pairs)
        .toDF("later", "earlier")
        .filter("later != earlier")
    )


def _batch_alignment_pairs(
    pairs: DataFrame, fingerprints: DataFrame, scratch: Scratch
) -> DataFrame:
    """Batch pairs into rows of one base document (``host``) and a bounded number of probe documents (``guests``).

    The shorter document of a pair is the probe, so a long document with many candidates is not replicated for each.
    """
    later_is_base = "later.n_lines > earlier.n_lines"
    role_exprs = (
        f"IF({later_is_base}, later, earlier) AS host",
        f"IF({later_is_base}, earlier, later) AS doc",
    )
    pairs = scratch.store(pairs.selectExpr(*role_exprs).distinct(), "document-pairs")
    batch_counts = pairs.groupBy("host").agg(
        F.ceil(F.count("*") / _PROBES_PER_ROW).alias("parts")
    )
    batch_counts = scratch.store(batch_counts.filter("parts > 1"), "busy-hosts")
    probes = lookup(pairs, batch_counts, "host", spread_by="doc").join(
        fingerprints, "doc"
    )
    probe_batches = probes.groupBy("host", F.pmod(F.xxhash64("doc"), F.col("parts")))
    probe_batches = probe_batches.agg(
        F.collect_list(F.struct("doc", "hashes", "lengths")).alias("guests")
    )
    base_docs = fingerprints.selectExpr("doc AS host", "hashes", "lengths")
    return probe_batches.join(base_docs, "host").select(*base_docs.columns, "guests")


def _align(
    min_block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deletions = set()
        for base_doc, hashes, lengths, probes in zip(*batch.columns):
            fingerprint = {
                "doc": base_doc.as_py(),
                "hashes": _to_int_list(hashes),
                "lengths": _to_int_list(lengths),
            }
            deletions.update(
                _find_aligned_duplicates(fingerprint, probes.as_py(), min_block_chars)
            )
        if deletions:
            yield pa.record_batch(
                [list(column) for column in zip(*deletions)], _DELETIONS
            )


def _find_aligned_duplicates(
    base: dict, probes: list[dict], min_block_chars: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the document key and index of each duplicate line in the later document of each base-probe pair."""
    base_key = _document_key(base["doc"])
    diff = PatienceDiff(base["hashes"])
    base_runs = shortest_runs(base["hashes"], base["lengths"], min_block_chars)
    base_duplicates = set()
    for probe in probes:
        probe_key = _document_key(probe["doc"])
        for probe_start, base_start, length in diff.common_blocks(probe["hashes"]):
            if (
                sum(probe["lengths"][probe_start : probe_start + length])
                >= min_block_chars
            ):
                later_key, start = max((base_key, base_start), (probe_key, probe_start))
                yield from ((*later_key, line) for line in range(start, start + length))
        probe_runs = shortest_runs(probe["hashes"], probe["lengths"], min_block_chars)
        common_runs = [run for run in probe_runs if run in base_runs]
        if probe_key < base_key:
            base_duplicates.update(common_runs)
        else:
            yield from (
                (*probe_key, line)
                for line in covered_positions(
                    span for run in common_runs for span in probe_runs[run]
                )
            )
    yield from (
        (*base_key, line)
        for line in covered_positions(
            span for run in base_duplicates for span in base_runs[run]
        )
    )


def _to_int_list(scalar: pa.ListScalar) -> list[int]:
    return scalar.values.to_numpy().tolist()


def _document_key(doc: dict) -> tuple[int, int]:
    return doc["id_order"], doc["text_hash"]
