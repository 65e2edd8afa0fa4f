"""Incrementally maintain a stored fact table from sales batches and customer updates."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchtally.functions.arithmetic import total
from branchtally.operators.columns import quoted, union_all
from branchtally.operators.lookup import lookup
from branchtally.operators.sieve import sieve
from branchtally.operators.sizes import bounded_tasks, fits_broadcast, input_bytes
from branchtally.plans.cleaning import mended, record_digest, repair_records
from branchtally.plans.customer_history import BUCKETS, CustomerStore
from branchtally.plans.fact import Benchmarks, with_sale_attributes
from branchtally.plans.warehouse import Warehouse
from branchtally.schemas import FACT_SCHEMA
from branchtally.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    Scratch,
    materialize,
    get_results_scratch,
)
from branchtally.sources.versioned import VersionedTable

# Customer attributes denormalized onto each sale, and the subset whose changes a restatement reports.
CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "segment",
    "is_strategic",
    "city_id",
    "city",
    "department",
    "region",
)
LISTED_ATTRIBUTES = ("segment", "is_strategic", "city_id")

# Deduplication key. The digest only has to distinguish sales with the same customer, timestamp and amount.
_DEDUP_KEYS = ["customer_id", "sale_date", "amount", "digest"]
_DIGEST_BYTES = 8
_DAY = "CAST(sale_date AS DATE) AS _day"
_SAMPLE_MODULUS = 100


@dataclass(frozen=True)
class BatchSummary:
    """A raw batch's row count (``size``), ``fingerprint``, and customer id sample (``buyers``) for finding hot keys."""

    size: int
    fingerprint: str
    buyers: DataFrame

    @classmethod
    def of(cls, raw_sales: DataFrame, scratch: Scratch) -> "BatchSummary":
        """Compute the summary in a single scan. The fingerprint is independent of row order.

        Sampled records are grouped by hash, and all others are aggregated into a single group.
        """
        hashed = raw_sales.selectExpr(
            "id_cliente", "xxhash64(to_json(struct(*))) AS hash"
        )
        sample_key = F.expr(f"IF(hash % {_SAMPLE_MODULUS} = 0, hash, NULL) AS sampled")
        agg_exprs = (
            "count(*) AS size",
            "sum(CAST(hash AS DECIMAL(38))) AS hashes",
            "min(id_cliente) AS id_cliente",
        )
        groups = scratch.store(
            hashed.groupBy(sample_key).agg(*map(F.expr, agg_exprs)), "summary"
        )
        row_count, hash_sum = groups.select(total("size"), F.sum("hashes")).first()
        return cls(
            row_count,
            f"{row_count}:{hash_sum}",
            groups.filter("sampled IS NOT NULL").select("id_cliente"),
        )


class FactStore:
    """An incrementally loaded fact table that matches a full rebuild after every batch.

    ``fact`` holds the sales, each with a ``digest`` for detecting later duplicates, and its commit labels record
    which batches are loaded. ``customers`` holds the customer dimension, in ``customer_buckets`` buckets, once it
    has received updates. Every step ends in a single commit, so repeating an interrupted call resumes it.
    """

    def __init__(
        self, warehouse: Warehouse, store_dir: str, customer_buckets: int = BUCKETS
    ):
        self.warehouse = warehouse
        self.customers = CustomerStore(
            warehouse.spark, f"{store_dir}/customers", customer_buckets
        )
        self.fact = VersionedTable(
            warehouse.spark, f"{store_dir}/fact", partition="year"
        )
        self._days: DataFrame | None = None
        self._buyers: dict[str, DataFrame] = {}

    def read(self) -> DataFrame:
        """Return the fact table, computing tiers and rate differences on read if a ``refresh`` is pending."""
        fact = (
            self._remeasured(get_results_scratch())
            if self.fact.has_appended_rows()
            else self.fact.read()
        )
        return fact.drop("digest", "_displaces")

    def loaded_batches(self) -> list[str]:
        """Return the names of the batches that ``load`` has merged so far, in order."""
        return [
            label.rpartition("@")[0] for label in self.fact.labels() if "@" in label
        ]

    def load(
        self, batches: Mapping[str, DataFrame], mend: bool = False, refresh: bool = True
    ) -> None:
        """Merge each batch of raw sales, skipping any already loaded with the same name and records.

        The table is refreshed after the last batch. Pass ``refresh=False`` to defer this when more batches follow.
        """
        loaded_labels = self.fact.labels()
        for batch_no, (name, raw_sales) in enumerate(batches.items(), start=1):
            summary = BatchSummary.of(raw_sales, self.warehouse.scratch)
            if (label := f"{name}@{summary.fingerprint}") not in loaded_labels:
                records = repair_records(mended(raw_sales) if mend else raw_sales)
                self.merge(
                    records,
                    label,
                    refresh=refresh and batch_no == len(batches),
                    summary=summary,
                )
            self._buyers[label] = summary.buyers
        if refresh:
            self.refresh()

    def merge(
        self,
        records: DataFrame,
        label: str,
        refresh: bool = True,
        summary: BatchSummary | None = None,
    ) -> None:
        """Commit the sales in repaired ``records`` that are new or have a lower ``line_no`` than their stored duplicate.

        Rows are appended with the ``line_no`` they supersede, if any, in ``_displaces``. A batch with no such rows
        causes no rewrite. With ``refresh=False``, tiers and rate differences are deferred to the next refresh.
        """
        total_bytes = input_bytes(records) + self._stored_bytes()
        with bounded_tasks(self.warehouse.spark, total_bytes), Scratch() as scratch:
            sales = scratch.store(
                self._customer_sales(records, summary, scratch),
                "batch",
                HIGH_COMPRESSION_CODEC,
            )
            if self.fact.version:
                sales_to_append = self._dimensions.with_places(
                    _filter_new_or_earlier(sales, self._known_sales(sales, scratch))
                )
                self.fact.append(
                    union_all(
                        [self._stored().limit(0), with_sale_attributes(sales_to_append)]
                    ),
                    label,
                )
            elif refresh:
                self.fact.commit(
                    Benchmarks.of(sales).enrich(self._dimensions.with_places(sales)),
                    label,
                )
            else:
                self.fact.append(
                    _prepare_initial_sales(self._dimensions.with_places(sales)), label
                )
        if refresh:
            self.refresh()

    def refresh(self) -> None:
        """Recompute and commit tiers and rate differences if any sales were appended since the last refresh."""
        if self.fact.has_appended_rows():
            with bounded_tasks(
                self.warehouse.spark, self._stored_bytes()
            ), Scratch() as scratch:
                self.fact.commit(self._remeasured(scratch), "refresh")

    def restate(self, customer_updates: DataFrame) -> DataFrame:
        """Upsert the customers, apply their new attributes to the stored sales, and return a change report.

        Only year partitions with stale sales are rewritten, so repeating a restatement leaves the fact table
        unchanged. Sales of customers without an update are copied without a shuffle. Dimensions and samples
        materialized by an earlier ``load`` are reused.
        """
        self.refresh()
        total_bytes = input_bytes(customer_updates) + self._stored_bytes()
        with bounded_tasks(self.warehouse.spark, total_bytes), Scratch() as scratch:
            previous_dimensions = vars(self).pop("_dimensions", self.warehouse)
            vars(self).pop("_customer_count", None)
            self.customers.start_from(previous_dimensions.customers)
            self.customers.upsert(customer_updates)
            updated_customers = self.customers.table.read().filter(
                "update_no IS NOT NULL"
            )
            located_customers = self.warehouse.using(
                customers=updated_customers, cities=previous_dimensions.cities
            ).located_customers
            new_attributes = located_customers.select(
                "customer_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("new")
            )
            new_attributes = scratch.store(new_attributes, "updated")

            candidate_sales, unaffected_sales = sieve(
                self.fact.read(), new_attributes, ["customer_id"]
            )
            joined = lookup(
                candidate_sales,
                new_attributes,
                "customer_id",
                key_sample=self._sample_of_touched(new_attributes),
            )
            joined = materialize(
                joined.withColumn("_stale", _attributes_changed(CUSTOMER_ATTRIBUTES)),
                "compared",
                HIGH_COMPRESSION_CODEC,
            )
            stale_sales = joined.filter("_stale")
            if years := self.fact.partitions_of(stale_sales):
                update_exprs = {
                    name: F.expr(f"IF(_stale, new.{name}, {name})")
                    for name in CUSTOMER_ATTRIBUTES
                }
                restated = (
                    joined.withColumns(update_exprs)
                    .drop("new", "_stale")
                    .unionByName(unaffected_sales)
                )
                self.fact.commit(
                    restated.filter(F.col("year").isin(years)), "restatement"
                )

        old_new_pairs = [
            (f"{name} AS old_{name}", f"new.{name} AS new_{name}")
            for name in (*LISTED_ATTRIBUTES, "region")
        ]
        reported_sales = stale_sales.filter(_attributes_changed(LISTED_ATTRIBUTES))
        return reported_sales.selectExpr(
            "line_no",
            "customer_id",
            "profit",
            *[column for pair in old_new_pairs for column in pair],
        )

    def _sample_of_touched(self, customers: DataFrame) -> DataFrame | None:
        """Return a key sample for finding hot keys among ``customers`` without scanning their sales.

        Returns None unless ``load`` has sampled every batch on this instance.
        """
        batch_labels = [
            label
            for label in self.fact.labels()
            if label not in ("refresh", "restatement")
        ]
        if not all(label in self._buyers for label in batch_labels):
            return None
        sampled_ids = union_all(
            self._buyers[label] for label in batch_labels
        ).selectExpr("id_cliente AS customer_id")
        return sieve(sampled_ids, customers, ["customer_id"])[0]

    def _remeasured(self, scratch: Scratch) -> DataFrame:
        """Drop superseded duplicates and recompute derived columns from table-wide quartiles and product means."""
        stored = self._stored()
        join_keys = [*_DEDUP_KEYS, "line_no"]
        superseded_keys = stored.filter("_displaces IS NOT NULL").selectExpr(
            *_DEDUP_KEYS, "_displaces AS line_no"
        )
        superseded_keys = scratch.store(superseded_keys, "displaced")
        candidate_sales, unaffected_sales = sieve(
            stored.drop("_displaces"), superseded_keys, join_keys
        )
        sales = unaffected_sales.unionByName(
            candidate_sales.join(superseded_keys, join_keys, "left_anti")
        )
        return Benchmarks.of(stored.filter("_displaces IS NULL")).enrich(sales)

    def _known_sales(self, sales: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the keys of the ``sales`` already stored, each with its lowest stored ``line_no`` as ``_displaces``.

        Duplicates fall on the same day. For each day on both sides, the side with fewer sales pre-filters the other,
        so the filter and the shuffle scale with the overlap rather than the batch or the table. Year partitions with
        no overlapping day are pruned. The broadcast size is bounded by the number of calendar days.
        """
        overlapping_days = self._count_days(sales).filter("_old > 0 AND _new > 0")
        has_fewer_stored_by_year = dict(
            overlapping_days.groupBy(F.year("_day"))
            .agg(F.expr("bool_or(_old < _new)"))
            .collect()
        )

        def get_overlapping_sales(years: Collection[int]) -> DataFrame:
            columns = (*_DEDUP_KEYS, "line_no", _DAY)
            stored = self._stored(years).selectExpr(*columns, "true AS _stored")
            return stored.unionByName(
                sales.selectExpr(*columns, "false AS _stored")
            ).join(F.broadcast(overlapping_days), "_day")

        build_side = get_overlapping_sales(
            [
                year
                for year, has_fewer_stored in has_fewer_stored_by_year.items()
                if has_fewer_stored
            ]
        )
        build_side = scratch.store(
            build_side.filter("_stored = (_old < _new)").select("digest"), "digests"
        )
        candidate_duplicates, _ = sieve(
            get_overlapping_sales(has_fewer_stored_by_year.keys()),
            build_side,
            ["digest"],
        )
        agg_exprs = (
            "min(IF(_stored, line_no, NULL)) AS _displaces",
            "bool_or(NOT _stored) AS _resent",
        )
        key_groups = candidate_duplicates.groupBy(*_DEDUP_KEYS).agg(
            *map(F.expr, agg_exprs)
        )
        return scratch.store(
            key_groups.filter("_resent AND _displaces IS NOT NULL").drop("_resent"),
            "known-sales",
        )

    def _count_days(self, sales: DataFrame) -> DataFrame:
        """Count sales per day in this batch (``_new``) and before it (``_old``), including resent duplicates.

        Only the first call scans the stored table. Later calls add to the previous counts.
        """
        previous_counts = self._days
        scratch = self.warehouse.scratch
        if previous_counts is None:
            old_counts = self.fact.read().selectExpr(_DAY, "1L AS _old")
        else:
            old_counts = previous_counts.selectExpr("_day", "_old + _new AS _old")
        combined_counts = union_all([old_counts, sales.selectExpr(_DAY, "1L AS _new")])
        self._days = scratch.store(
            combined_counts.groupBy("_day").agg(
                *[total(name).alias(name) for name in ("_old", "_new")]
            ),
            "days",
        )
        if previous_counts is not None:
            scratch.free(previous_counts)
        return self._days

    def _stored(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the stored rows, truncating digests so that tables written with full-length ones stay comparable."""
        return self.fact.read(years).withColumn(
            "digest", F.col("digest").substr(1, _DIGEST_BYTES)
        )

    def _stored_bytes(self) -> int:
        return input_bytes(self.fact.read()) if self.fact.version else 0

    def _customer_sales(
        self, records: DataFrame, summary: BatchSummary | None, scratch: Scratch
    ) -> DataFrame:
        """Return a batch's clean sales with their customer attributes and ``digest``.

        Pre-filtering the customers scans the batch several times, so a batch that may need it is materialized first
        to avoid repeating the text repair.
        """
        dimensions = self._dimensions
        if not fits_broadcast(dimensions.customers) and (
            summary is None or summary.size < self._customer_count
        ):
            records = scratch.store(records, "repaired", HIGH_COMPRESSION_CODEC)
            dimensions = self._dimensions_for(
                records, summary.size if summary else records.count()
            )
        digest = record_digest(records).substr(1, _DIGEST_BYTES)
        return dimensions.customer_sales(
            records, summary.buyers if summary else None, digest=digest
        )

    def _dimensions_for(self, records: DataFrame, row_count: int) -> Warehouse:
        """Return the current dimensions, pre-filtered so a batch does not shuffle more customers than it has records."""
        if row_count >= self._customer_count:
            return self._dimensions
        customer_ids = records.selectExpr("id_cliente AS customer_id")
        candidate_customers, _ = sieve(
            self._dimensions.customers, customer_ids, ["customer_id"]
        )
        return self._dimensions.using(customers=candidate_customers)

    @cached_property
    def _customer_count(self) -> int:
        return self._dimensions.customers.count()

    @cached_property
    def _dimensions(self) -> Warehouse:
        """The warehouse with its current dimensions, computed once for all batches."""
        if not self.customers.table.version:
            return self.warehouse.with_stored_dimensions()
        customers = self.customers.table.read().drop("changed_at", "update_no")
        return self.warehouse.using(customers=customers).with_stored_dimensions()


def _filter_new_or_earlier(sales: DataFrame, known_sales: DataFrame) -> DataFrame:
    """Keep sales that are not in ``known_sales`` or have a lower ``line_no`` than their stored duplicate."""

    def join_and_filter(df: DataFrame) -> DataFrame:
        return df.join(known_sales, _DEDUP_KEYS, "left").filter(
            "_displaces IS NULL OR line_no < _displaces"
        )

    if fits_broadcast(known_sales):
        return join_and_filter(sales)
    candidate_duplicates, new_sales = sieve(sales, known_sales, ["digest"])
    return union_all([new_sales, join_and_filter(candidate_duplicates)])


def _prepare_initial_sales(sales: DataFrame) -> DataFrame:
    """Conform the first batch to the fact schema, with null ``amount_tier``, ``rate_diff`` and ``_displaces``."""
    null_column_types = {
        name: FACT_SCHEMA[name].dataType for name in ("amount_tier", "rate_diff")
    }
    null_column_types["_displaces"] = sales.schema["line_no"].dataType
    fact = with_sale_attributes(sales).withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in null_column_types.items()
        }
    )
    return fact.select(
        *FACT_SCHEMA.names,
        *[quoted(name) for name in fact.columns if name not in FACT_SCHEMA.names],
    )


def _attributes_changed(attributes: tuple[str, ...]) -> Column:
    unchanged_condition = " AND ".join(f"{name} <=> new.{name}" for name in attributes)
    return F.expr(f"new IS NOT NULL AND NOT ({unchanged_condition})")


def batches_by_arrival_year(raw_sales: DataFrame) -> dict[str, DataFrame]:
    """Split a backlog of raw sales into one batch per arrival year, oldest first."""
    years = sorted(
        row[0] for row in raw_sales.select(F.year("received_at")).distinct().collect()
    )
    format_year_start = "make_timestamp_ntz({}, 1, 1, 0, 0, 0)".format
    return {
        str(year): raw_sales.filter(
            f"received_at >= {format_year_start(year)} AND received_at < {format_year_start(year + 1)}"
        )
        for year in years
    }
