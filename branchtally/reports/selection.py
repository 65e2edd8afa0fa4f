"""Dashboard filters on year, region, segment and product type.

A page can be computed for a single ``Selection`` or for a whole table of ``SavedSelections`` at once. In both
cases it filters the sales, pre-aggregates them, and only then assigns the subtotals to selections.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.operators.columns import union_all
from branchtally.operators.ranking import with_position
from branchtally.operators.sizes import fits_broadcast, shuffle_width

FILTER_COLUMNS = ("year", "region", "segment", "product_type")


@dataclass(frozen=True)
class Selection:
    """One user's filter values. ``[]`` matches nothing, and ``None`` matches any non-null value."""

    years: Sequence[int] | None = None
    regions: Sequence[str] | None = None
    segments: Sequence[str] | None = None
    product_types: Sequence[str] | None = None

    keys: ClassVar[tuple[str, ...]] = ()

    def narrow(self, fact: DataFrame) -> DataFrame:
        """Filter to the selected sales, using predicates that push down to the Parquet scan."""
        for name, values in zip(FILTER_COLUMNS, astuple(self)):
            fact = fact.filter(
                f"{name} IS NOT NULL"
                if values is None
                else F.col(name).isin(list(values))
            )
        return fact

    def assign(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since all rows filtered by ``narrow`` belong to this selection."""
        return df

    def pad(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since a global aggregation produces a row even for empty input."""
        return df


@dataclass(frozen=True)
class SavedSelections:
    """Multiple selections, held in a DataFrame with the ``saved_filters`` schema."""

    table: DataFrame

    keys: ClassVar[tuple[str, ...]] = ("filter_id",)

    def narrow(self, fact: DataFrame) -> DataFrame:
        """Filter to the visible sales, which are the only ones a selection can match."""
        return filter_visible_sales(fact)

    def assign(self, df: DataFrame) -> DataFrame:
        """Join each row filtered by ``narrow`` to every matching selection, adding its ``filter_id``.

        Selections are indexed by region and segment, with null as a wildcard. Each row is exploded into its
        four possible join keys, which avoids comparing it against every selection.
        """
        index_df, probe_df = self.table, df
        for name in ("region", "segment"):
            values_expr = (
                f"coalesce(array_distinct(array_compact(sel_{name}s)), array(NULL))"
            )
            index_df = index_df.withColumn(
                f"_chosen_{name}", F.explode(F.expr(values_expr))
            )
            probe_df = probe_df.withColumn(
                f"_probe_{name}", F.explode(F.expr(f"array({name}, NULL)"))
            )
        join_condition = F.expr(
            "_probe_region <=> _chosen_region AND _probe_segment <=> _chosen_segment"
            " AND (sel_years IS NULL OR array_contains(sel_years, year))"
            " AND (sel_types IS NULL OR array_contains(sel_types, product_type))"
        )
        if not fits_broadcast(self.table):
            # Salt all join keys to avoid skew: cardinality is low and every row has the wildcard key (null, null).
            num_salts = shuffle_width(df)
            probe_df = probe_df.withColumn(
                "_salt", F.pmod(F.hash(*df.columns), F.lit(num_salts))
            )
            index_df = index_df.withColumn(
                "_copy", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
            )
            join_condition &= F.col("_salt") == F.col("_copy")
        return probe_df.join(index_df, join_condition).select("filter_id", *df.columns)

    def pad(self, df: DataFrame) -> DataFrame:
        """Add a row of nulls per selection, so selections with no matching sales still appear after aggregation."""
        return union_all([df, self.table.select("filter_id")])


Selections = Selection | SavedSelections


def filter_visible_sales(fact: DataFrame) -> DataFrame:
    """Return the sales the dashboard shows by default: those with a non-null region and segment."""
    return Selection().narrow(fact)


def filter_visible_customers(located_customers: DataFrame) -> DataFrame:
    """Return customers with a non-null region and segment, selecting only the attributes that reports use."""
    visible_customers = located_customers.filter(
        "region IS NOT NULL AND segment IS NOT NULL"
    )
    return visible_customers.select("customer_id", "region", "segment", "is_strategic")


def filter_options(fact: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each filter column, numbered in ascending order."""
    combinations = (
        fact.select(*FILTER_COLUMNS)
        .distinct()
        .withColumn("year", F.col("year").cast("string"))
    )
    options = (
        combinations.unpivot([], list(FILTER_COLUMNS), "dimension", "option")
        .dropna()
        .distinct()
    )
    order = [F.expr("IF(dimension = 'year', try_cast(option AS INT), 0)"), "option"]
    return with_position(options, "position", order, by=["dimension"])
