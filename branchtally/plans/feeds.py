"""Build one fact table from three feeds: the current system, a legacy export, and delivered files.

Every feed gets the same text repair before deduplication, so differently garbled duplicates of a sale count once.
Records are ordered by feed, then line or file, then record number within the file; the first duplicate is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.plans.cleaning import mended
from branchtally.plans.incremental import FactStore, batches_by_arrival_year
from branchtally.plans.warehouse import Warehouse
from branchtally.schemas import FACT_SCHEMA, SOURCE_SCHEMAS
from branchtally.sources import deliveries
from branchtally.sources.scratch import Scratch
from branchtally.sources.versioned import BatchLog

FEEDS = ("raw_sales", "legacy_sales", "sales_files")


class MultiFeedStore:
    """A ``FactStore`` in ``store_dir`` that loads all three feeds idempotently and in any order.

    Consecutive loads can pass ``refresh=False`` and call ``refresh`` once at the end.
    """

    def __init__(self, source_warehouse: Warehouse, store_dir: str):
        self._landed = source_warehouse
        self._folder = store_dir
        legacy_customers = source_warehouse.raw("legacy_customers").select(
            SOURCE_SCHEMAS["raw_customers"].names
        )
        dimensions = {
            "raw_customers": _with_line_no(legacy_customers, 0).unionByName(
                _with_line_no(source_warehouse.raw("raw_customers"), 1)
            ),
            "raw_cities": source_warehouse.raw("raw_cities"),
            "raw_branches": source_warehouse.raw("raw_branches"),
        }
        sources = {
            "raw_sales": source_warehouse.raw("raw_sales"),
            **{name: mended(table) for name, table in dimensions.items()},
        }
        self._store = FactStore(Warehouse.of(sources), store_dir)

    def load_tables(self, refresh: bool = True) -> None:
        """Merge the current system's sales as one batch, and legacy sales as one batch per arrival year."""
        current, legacy = (
            _with_line_no(self._landed.raw(name), feed_index)
            for feed_index, name in enumerate(FEEDS[:2])
        )
        batches = {
            f"legacy_sales {year}": batch
            for year, batch in batches_by_arrival_year(legacy).items()
        }
        self._store.load({"raw_sales": current, **batches}, mend=True, refresh=refresh)

    def load_delivery(
        self, sales_files: DataFrame, batch_id: int, refresh: bool = True
    ) -> None:
        """Merge one micro-batch of a file stream, appending rejections to the ``refused`` log."""
        with Scratch() as scratch:
            records = scratch.store(
                deliveries.parse_file_records(sales_files), "records"
            )
            BatchLog(records.sparkSession, f"{self._folder}/refused").append(
                deliveries.get_rejections(records), batch_id
            )
            sales = deliveries.extract_valid_sales(
                records, prepare=mended
            ).withColumnRenamed("file_id", "line_no")
            self._store.merge(
                _with_line_no(sales, FEEDS.index("sales_files"), "record_no"),
                f"sales_files {batch_id}",
                refresh,
            )

    def refresh(self) -> DataFrame:
        """Bring the stored tiers and rate differences up to date, and return the stored sales."""
        self._store.refresh()
        return self.read()

    def read(self) -> DataFrame:
        """Return the stored sales, each with its ``feed``, ``source_no`` and ``record_no``."""
        feed = F.lit(list(FEEDS))[F.col("line_no.feed")].alias("feed")
        return self._store.read().select(
            feed, "line_no.source_no", "line_no.record_no", *FACT_SCHEMA.names[1:]
        )


def _with_line_no(
    records: DataFrame, feed_index: int, record_no_expr: str = "0L"
) -> DataFrame:
    ordering_key = F.expr(
        f"struct({feed_index} AS feed, line_no AS source_no, {record_no_expr} AS record_no)"
    )
    return records.withColumn("line_no", ordering_key).drop("record_no")
