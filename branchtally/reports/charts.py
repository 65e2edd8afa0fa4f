"""Aggregations for the dashboard charts.

Monthly charts group by month of the year, combining the same month across years. Counts refer to sales, not
customers, and locations refer to where the customer lives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchtally.functions.arithmetic import round_for_ranking
from branchtally.functions.classes import strategic_label
from branchtally.functions.periods import month_name
from branchtally.reports.measures import summarize

# Maps grouping keys that have a display label to (label column, label function).
_KEY_LABELS = {
    "month": ("month_name", month_name),
    "is_strategic": ("strategic_label", strategic_label),
}


@dataclass(frozen=True)
class Chart:
    """A chart that aggregates ``measures`` by ``keys``, sorted by the keys unless ``sort_by`` names a measure.

    With ``pie``, each row also includes its ``share`` of the first measure's total.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    sort_by: str | None = None
    descending: bool = False
    pie: bool = False

    @property
    def labels(self) -> tuple[str, ...]:
        """The columns used as row labels."""
        return tuple(
            _KEY_LABELS[key][0] if key in _KEY_LABELS else key for key in self.keys
        )

    def figures(self, sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the unsorted chart data, aggregated separately for each ``by`` group."""
        aggregated = summarize(sales, [*by, *self.keys], self.measures)
        for key in _KEY_LABELS.keys() & set(self.keys):
            label_col, label_fn = _KEY_LABELS[key]
            labeled = aggregated.select(
                *by, *self.keys, label_fn(F.col(key)).alias(label_col), *self.measures
            )
            aggregated = labeled.filter(f"{label_col} IS NOT NULL")
        if self.pie:
            measure = self.measures[0]
            aggregated = aggregated.withColumn(
                "share",
                F.try_divide(measure, F.sum(measure).over(Window.partitionBy(*by))),
            )
        return aggregated

    def order(self) -> list[Column | str]:
        """Return the sort order. Nulls sort last and keys break ties, so it is independent of partitioning."""
        if self.sort_by is None:
            return list(self.keys)
        sort_col = (
            round_for_ranking(self.sort_by)
            if self.sort_by.endswith("_pct")
            else F.col(self.sort_by)
        )
        return [
            (
                sort_col.desc_nulls_last()
                if self.descending
                else sort_col.asc_nulls_last()
            ),
            *self.keys,
        ]

    def table(self, sales: DataFrame) -> DataFrame:
        """Return the sorted chart data."""
        return self.figures(sales).orderBy(*self.order())


PROFIT_BY_MONTH = Chart(("month",), ("profit",))
MONTHLY_TREND = Chart(("month",), ("profit", "amount"))
PROFIT_BY_PRODUCT_TYPE = Chart(("product_type",), ("profit",), pie=True)

PROFIT_BY_PRODUCT = Chart(("product",), ("profit",), sort_by="profit")
RATE_BY_PRODUCT = Chart(("product",), ("rate_pct",), sort_by="rate_pct")
MONTHLY_PROFIT_BY_PRODUCT = Chart(("month", "product"), ("profit",))
AMOUNT_BY_TYPE_AND_TIER = Chart(("product_type", "amount_tier"), ("amount",))

PROFIT_BY_SEGMENT = Chart(("segment",), ("profit",), sort_by="profit", descending=True)
RATE_DIFF_BY_SEGMENT = Chart(
    ("segment",), ("rate_diff_pct",), sort_by="rate_diff_pct", descending=True
)
TIER_DISTRIBUTION = Chart(
    ("amount_tier",), ("n_sales",), sort_by="n_sales", descending=True, pie=True
)
STRATEGIC_DISTRIBUTION = Chart(
    ("is_strategic",), ("n_sales",), sort_by="n_sales", descending=True, pie=True
)

PROFIT_BY_REGION = Chart(("region",), ("profit",), sort_by="profit", descending=True)
PROFIT_BY_DEPARTMENT = Chart(("department",), ("profit",), sort_by="profit")
PROFIT_BY_CITY = Chart(("city",), ("profit",), sort_by="profit", descending=True)
PROFIT_BY_REGION_AND_SEGMENT = Chart(("region", "segment"), ("profit",))

SCORECARD = Chart(
    ("branch", "manager"),
    ("profit", "amount", "n_sales", "mean_rate"),
    "profit",
    descending=True,
)
RATE_BY_BRANCH = Chart(("branch",), ("mean_rate", "rate_pct"), sort_by="rate_pct")
