"""Upsert customer updates into the dimension and run point-in-time queries over their history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchtally.functions.arithmetic import total
from branchtally.operators.columns import union_all
from branchtally.operators.ranking import top_rows
from branchtally.plans.cleaning import CUSTOMER_COLUMNS, build_cleaning_exprs
from branchtally.sources.scratch import materialize
from branchtally.sources.versioned import VersionedTable

BUCKETS = 8

_ATTRIBUTE_COLUMNS = tuple(name for name in CUSTOMER_COLUMNS if name != "customer_id")


def clean_updates(customer_updates: DataFrame) -> DataFrame:
    """Drop updates without a customer id and apply the customer dimension's cleaning rules."""
    return customer_updates.filter("id IS NOT NULL").select(
        *build_cleaning_exprs(CUSTOMER_COLUMNS), "changed_at", "update_no"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    newest_first = [F.desc_nulls_last("changed_at"), F.desc_nulls_last("update_no")]
    return top_rows(versions, newest_first, 1, by=["customer_id"]).drop("rank")


class CustomerStore:
    """The stored customer dimension.

    Each record tracks its source update, so late and replayed updates cannot overwrite newer ones.
    Records are bucketed by id, and an upsert rewrites only the affected buckets. Choose many more
    buckets than there are updates in a batch; the bucket count is fixed when the table is created.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.table = VersionedTable(
            spark, path, partition=f"pmod(hash(customer_id), {buckets})"
        )

    def start_from(self, customers: DataFrame) -> None:
        """Commit the clean customers as the initial snapshot, unless one already exists."""
        if not self.table.version:
            null_update_columns = (
                "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
                "CAST(NULL AS BIGINT) AS update_no",
            )
            records = customers.filter("customer_id IS NOT NULL").selectExpr(
                *CUSTOMER_COLUMNS, *null_update_columns
            )
            self.table.commit(records, "start")

    def upsert(self, customer_updates: DataFrame) -> None:
        """Keep the latest version of each customer, whether stored or incoming, and insert new customers.

        Only the updated customers are ranked. With a small batch, the others are not shuffled.
        """
        updates = materialize(
            _get_latest_versions(clean_updates(customer_updates)), "updates"
        )
        existing = self.table.read(self.table.partitions_of(updates))
        updated_ids = updates.select("customer_id")
        # Stored ids are never null, but Spark infers that only for the semi join. Filtering lets both joins share a shuffle.
        existing = existing.filter("customer_id IS NOT NULL")
        latest_versions = _get_latest_versions(
            existing.join(updated_ids, "customer_id", "left_semi").unionByName(updates)
        )
        self.table.commit(
            existing.join(updated_ids, "customer_id", "left_anti").unionByName(
                latest_versions
            ),
            "upsert",
        )

    def changes(self) -> DataFrame:
        """Return every current record with an ``action`` describing its change since the initial snapshot."""
        initial_snapshot = self.table.read(commits=1).select(
            "customer_id", F.struct(*_ATTRIBUTE_COLUMNS).alias("start")
        )
        action = (
            F.when(F.col("start").isNull(), "inserted")
            .when(F.col("start") == F.struct(*_ATTRIBUTE_COLUMNS), "unchanged")
            .otherwise("updated")
        )
        joined = self.table.read().join(initial_snapshot, "customer_id", "left")
        return joined.select(*CUSTOMER_COLUMNS, "update_no", action.alias("action"))


def profit_by_segment_at_sale(
    sales: DataFrame, customers: DataFrame, customer_updates: DataFrame
) -> DataFrame:
    """Aggregate sales by year and customer segment at the time of sale, counting those whose segment now differs.

    Joining sales to versions would pair every sale of a high-volume customer with each of its updates, and a window
    per customer would put that customer in one task. Instead, both are unioned into a timeline aggregated per second.
    Versions are forward-filled within each month, then across months on one row per month and segment.
    """
    # Round each change up to a whole second, since sale timestamps have only second precision.
    updates = clean_updates(customer_updates).selectExpr(
        "customer_id",
        "changed_at + make_dt_interval(0, 0, 0, pmod(-extract(SECOND FROM changed_at), 1)) AS moment",
        "struct(changed_at, update_no, segment) AS version",
    )
    sale_events = sales.selectExpr(
        "customer_id", "sale_date AS moment", "1L AS n_sales", "amount", "profit"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_sales", "amount", "profit")]
    timeline = union_all(
        [
            sale_events.groupBy("customer_id", "moment").agg(*sum_exprs),
            updates.groupBy("customer_id", "moment").agg(
                F.max("version").alias("version")
            ),
        ]
    ).withColumn("month", F.trunc(F.col("moment").cast("date"), "month"))

    month_to_date_window = Window.partitionBy("customer_id", "month").orderBy("moment")
    effective_version = (
        F.max("version")
        .over(month_to_date_window)
        .dropFields("changed_at", "update_no")
    )
    filled_timeline = timeline.withColumn("in_force", effective_version)
    monthly = filled_timeline.groupBy("customer_id", "month", "in_force").agg(
        *sum_exprs, F.max("version").alias("version")
    )
    monthly = union_all(
        [
            monthly,
            customers.select("customer_id", F.col("segment").alias("first_segment")),
        ]
    )

    customer_window = Window.partitionBy("customer_id")
    prior_months_window = customer_window.orderBy(F.unix_date("month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    resolved = monthly.withColumns(
        {
            "carried": F.max("version").over(prior_months_window),
            "latest": F.max("version").over(customer_window),
            "first_segment": F.max("first_segment").over(customer_window),
        }
    ).filter("n_sales IS NOT NULL")
    segments = resolved.selectExpr(
        "year(month) AS year",
        "CASE WHEN in_force IS NOT NULL THEN in_force.segment"
        " WHEN carried IS NOT NULL THEN carried.segment ELSE first_segment END AS segment",
        "IF(latest IS NULL, first_segment, latest.segment) AS segment_now",
        "n_sales",
        "amount",
        "profit",
    )
    return segments.groupBy("year", "segment").agg(
        *[total(name).alias(name) for name in ("n_sales", "amount", "profit")],
        F.expr("sum(IF(segment <=> segment_now, 0, n_sales)) AS n_moved"),
    )
