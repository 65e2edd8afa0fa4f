"""Deduplication of sales across micro-batches.

Each batch is deduplicated like a static table, merging duplicates before the shuffle, and invalid records are dropped.
The only state kept per sale is its 32-byte digest. Duplicates share a sale date, so digests are partitioned by quarter
and each batch reads only the quarters it contains.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchtally.plans.cleaning import sales_with_digest
from branchtally.sources.scratch import Scratch
from branchtally.sources.versioned import BatchLog

_DEDUP_STATE_SCHEMA = StructType().add("digest", "binary").add("period", "integer")
_PERIOD_EXPR = "year(sale_date) * 10 + quarter(sale_date) AS period"


def process_new_sales(
    records: DataFrame,
    batch_id: int,
    state_dir: str,
    write_sales: Callable[[DataFrame], None],
) -> None:
    """Clean a batch of repaired records and call ``write_sales`` with the sales not seen in earlier batches.

    The deduplication state is updated only afterwards, so ``write_sales`` may get the same sales again after a restart.
    """
    dedup_state = BatchLog(records.sparkSession, f"{state_dir}/seen")
    if dedup_state.has(batch_id):
        return
    with Scratch() as scratch:
        sales = scratch.store(sales_with_digest(records), "batch")
        if batch_id > 0:
            periods = [
                row.period
                for row in sales.selectExpr(_PERIOD_EXPR).distinct().collect()
            ]
            seen_digests = (
                dedup_state.read(_DEDUP_STATE_SCHEMA)
                .filter(F.col("period").isin(periods))
                .join(sales, "digest", "left_semi")
            )
            sales = sales.join(
                scratch.store(seen_digests, "known-sales"), "digest", "left_anti"
            )
        write_sales(sales.drop("digest"))
        dedup_state.append(
            sales.selectExpr("digest", _PERIOD_EXPR), batch_id, partition_by=["period"]
        )
