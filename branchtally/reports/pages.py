"""Build the six dashboard pages as sets of tables.

Each page pre-aggregates the fact table in one scan and builds its charts from the subtotals, so its cost is
largely independent of the number of charts or selections. Only top-N lists and quartiles rescan individual sales.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchtally.forecasting import weekly
from branchtally.functions.arithmetic import to_percent, truncate
from branchtally.operators.columns import union_all
from branchtally.operators.quantiles import QUARTILES, exact_quantiles
from branchtally.operators.ranking import top_rows
from branchtally.reports import branches, charts, customers, summary
from branchtally.reports.charts import Chart
from branchtally.reports.measures import build_subtotal_columns, compute_subtotals
from branchtally.reports.selection import FILTER_COLUMNS, Selection, Selections
from branchtally.session import run_concurrently
from branchtally.sources.scratch import materialize

# Column-to-heading mappings for the panels that are displayed as tables.
HEADINGS = {
    "top_sales": {
        "rank": "#",
        "customer_id": "Cliente",
        "product": "Producto",
        "segment": "Segmento",
        "amount": "Monto ($)",
        "profit": "Ganancia ($)",
        "rate_label": "Tasa",
    },
    "scorecard": {
        "rank": "#",
        "branch": "Sucursal",
        "manager": "Gerente",
        "profit": "Ganancia ($)",
        "amount": "Monto ($)",
        "n_sales": "Clientes",
        "rate_label": "Rentabilidad",
    },
    "base_weeks": {
        "week": "Semana",
        "n_sales": "N° Ventas",
        "profit": "Ganancia ($)",
        "amount": "Monto ($)",
    },
}


def with_headings(df: DataFrame, panel_name: str) -> DataFrame:
    """Select a panel's display columns and rename them to their headings."""
    return df.select(*HEADINGS[panel_name]).withColumnsRenamed(HEADINGS[panel_name])


@dataclass(frozen=True)
class Panel:
    """One table on a page, with its label columns, measure columns and sort order.

    ``topic`` lets related panels share a name in the page's long-format output. A panel that only duplicates
    another panel's values has empty ``measures`` and is excluded from that output.
    """

    rows: DataFrame
    labels: Sequence[str]
    measures: Sequence[str]
    order: Sequence[Column | str] = ()
    topic: str | None = None


@dataclass(frozen=True)
class Page:
    """A set of named panels. ``keys`` are the columns that identify a selection when the page covers several."""

    keys: Sequence[str]
    panels: Mapping[str, Panel]

    def tables(self) -> dict[str, DataFrame]:
        """Return each panel's DataFrame, sorted in display order."""
        return {
            name: (
                panel.rows.orderBy(*order)
                if (order := [*self.keys, *panel.order])
                else panel.rows
            )
            for name, panel in self.panels.items()
        }

    def displayed_tables(self) -> dict[str, DataFrame]:
        """Return ``tables()`` with headings applied to the panels that are displayed as tables."""
        tables = self.tables()
        return tables | {
            name: with_headings(tables[name], name)
            for name in tables.keys() & HEADINGS.keys()
        }

    def long_form(self) -> DataFrame:
        """Unpivot the panels to long format, with one row per selection, panel, label, sublabel and measure."""
        panels = [
            (panel.topic or name, panel)
            for name, panel in self.panels.items()
            if panel.measures
        ]
        return union_all(self._unpivot(name, panel) for name, panel in panels)

    def _unpivot(self, name: str, panel: Panel) -> DataFrame:
        label, sublabel = [*panel.labels, "''", "''"][:2]
        stack_args = ", ".join(
            f"'{measure}', double({measure})" for measure in panel.measures
        )
        return panel.rows.selectExpr(
            *self.keys,
            f"'{name}' AS panel",
            f"string({label}) AS label",
            f"string({sublabel}) AS sublabel",
            f"stack({len(panel.measures)}, {stack_args}) AS (measure, value)",
        )


def executive_summary_page(
    fact: DataFrame, selections: Selections = Selection()
) -> Page:
    """Build the executive summary page: KPI cards, monthly profit and amount, and profit by product type."""
    by = selections.keys
    totals = _materialize_subtotals(
        fact, selections, summary.KPI_MEASURES, ["month", "product_type"]
    )
    panels = {
        "kpi": Panel(
            summary.kpi_cards(selections.pad(totals), by), (), summary.KPI_MEASURES
        ),
        "month": _build_chart_panel(charts.MONTHLY_TREND, totals, by),
        "product_type": _build_chart_panel(charts.PROFIT_BY_PRODUCT_TYPE, totals, by),
    }
    return Page(by, panels)


def products_page(fact: DataFrame, selections: Selections = Selection()) -> Page:
    """Build the products page: profit and rate per product, monthly profit, amounts by tier, and amount quartiles.

    Quartiles cover only the selected sales, while tiers are based on the full table, so the two may not agree.
    """
    by = selections.keys
    keys = ["product", "month", "product_type", "amount_tier"]
    amounts = selections.narrow(fact).select(*FILTER_COLUMNS, "amount")
    jobs = {
        "totals": lambda: _materialize_subtotals(
            fact, selections, ["profit", "amount", "rate_pct"], keys
        ),
        "quartiles": lambda: exact_quantiles(
            amounts, "amount", by, assign=selections.assign
        ),
    }
    totals, quartiles = run_concurrently(fact.sparkSession, jobs).values()
    truncated = (
        selections.pad(quartiles)
        .groupBy(*by)
        .agg(*[truncate(F.max(name)).alias(name) for name in QUARTILES])
    )
    panels = {
        "product_profit": _build_chart_panel(
            charts.PROFIT_BY_PRODUCT, totals, by, topic="product"
        ),
        "product_rate": _build_chart_panel(
            charts.RATE_BY_PRODUCT, totals, by, topic="product"
        ),
        "month_product": _build_chart_panel(
            charts.MONTHLY_PROFIT_BY_PRODUCT, totals, by
        ),
        "type_tier": _build_chart_panel(charts.AMOUNT_BY_TYPE_AND_TIER, totals, by),
        "quartiles": Panel(
            summary.with_quartile_labels(truncated), (), tuple(QUARTILES)
        ),
    }
    return Page(by, panels)


def customers_page(fact: DataFrame, selections: Selections = Selection()) -> Page:
    """Build the customers page: segment results, top ten sales by profit, and sales mix by tier and strategic flag."""
    by = selections.keys
    totals = _materialize_subtotals(
        fact,
        selections,
        ["profit", "rate_diff_pct"],
        ["segment", "amount_tier", "is_strategic"],
    )
    # A selection's top N sales are always among the top N of the filter combinations it covers.
    candidates = top_rows(
        selections.narrow(fact),
        customers.get_top_sales_order(),
        customers.TOP_N,
        FILTER_COLUMNS,
    )
    top_sales = customers.top_sales(selections.assign(candidates), by)
    panels = {
        "segment_profit": _build_chart_panel(
            charts.PROFIT_BY_SEGMENT, totals, by, topic="segment"
        ),
        "segment_rate": _build_chart_panel(
            charts.RATE_DIFF_BY_SEGMENT, totals, by, topic="segment"
        ),
        "top_sales": Panel(
            top_sales, ("rank", "line_no"), ("profit",), order=("rank",)
        ),
        "tier": _build_chart_panel(charts.TIER_DISTRIBUTION, totals, by),
        "strategic": _build_chart_panel(charts.STRATEGIC_DISTRIBUTION, totals, by),
    }
    return Page(by, panels)


def geography_page(fact: DataFrame, selections: Selections = Selection()) -> Page:
    """Build the geography page: profit by region, by department, by city, and by region and segment."""
    by = selections.keys
    totals = _materialize_subtotals(
        fact, selections, ["profit"], ["region", "department", "city", "segment"]
    )
    panels = {
        "region": _build_chart_panel(charts.PROFIT_BY_REGION, totals, by),
        "department": _build_chart_panel(charts.PROFIT_BY_DEPARTMENT, totals, by),
        "city": _build_chart_panel(charts.PROFIT_BY_CITY, totals, by),
        "region_segment": _build_chart_panel(
            charts.PROFIT_BY_REGION_AND_SEGMENT, totals, by
        ),
    }
    return Page(by, panels)


def branches_page(fact: DataFrame, selections: Selections = Selection()) -> Page:
    """Build the branches page: manager scorecard, mean rate per branch, monthly profit, and best and worst months."""
    by = selections.keys
    totals = _materialize_subtotals(
        fact, selections, charts.SCORECARD.measures, charts.SCORECARD.keys, ["month"]
    )
    scorecard = branches.branch_scorecard(totals, by).withColumn(
        "rate_pct", to_percent(F.col("mean_rate"))
    )
    month_panel = _build_chart_panel(charts.PROFIT_BY_MONTH, totals, by)
    flagged_months = summary.mark_best_and_worst(month_panel.rows, by)
    panels = {
        "scorecard": Panel(
            scorecard,
            charts.SCORECARD.keys,
            ("profit", "amount", "n_sales", "rate_pct"),
            ("rank",),
        ),
        "branch_rate": replace(
            _build_chart_panel(charts.RATE_BY_BRANCH, totals, by),
            measures=("rate_pct",),
        ),
        "month": month_panel,
        "best_month": replace(
            month_panel,
            rows=flagged_months.filter("is_best").select(month_panel.rows.columns),
        ),
        "worst_month": replace(
            month_panel,
            rows=flagged_months.filter("is_worst").select(month_panel.rows.columns),
        ),
    }
    return Page(by, panels)


def forecast_page(fact: DataFrame) -> Page:
    """Build the forecast page: three cards, weekly history with projection, and base weeks. Selections do not apply."""
    weeks = materialize(weekly.complete_weeks(weekly.weekly_totals(fact)), "weeks")
    measures = "n_sales", "profit", "amount", "trend", "in_base"
    panels = {
        "cards": Panel(
            weekly.forecast_summary(weeks),
            (),
            ("moving_average", "change_pct", "trend_forecast"),
        ),
        "series": Panel(
            weekly.history_with_projection(weeks),
            ("week", "kind"),
            measures,
            ("week",),
            topic="week",
        ),
        "base_weeks": Panel(weekly.base_weeks(weeks), ("week",), (), ("week",)),
    }
    return Page((), panels)


FILTERED_PAGES = {
    "summary": executive_summary_page,
    "products": products_page,
    "customers": customers_page,
    "geography": geography_page,
    "branches": branches_page,
}


def _materialize_subtotals(
    fact: DataFrame,
    selections: Selections,
    measures: Sequence[str],
    *grouping_sets: Sequence[str],
) -> DataFrame:
    """Materialize subtotals per selection and grouping set. Keys outside a row's grouping set are null."""
    sales = selections.narrow(fact)
    keys = [key for grouping_set in grouping_sets for key in grouping_set]

    def with_filter_columns(columns: Sequence[str]) -> list[str]:
        return [
            *FILTER_COLUMNS,
            *[name for name in columns if name not in FILTER_COLUMNS],
        ]

    grouped = sales.groupingSets(
        [with_filter_columns(grouping_set) for grouping_set in grouping_sets],
        *with_filter_columns(keys),
    )
    subtotals = selections.assign(grouped.agg(*build_subtotal_columns(sales, measures)))
    return materialize(
        compute_subtotals(subtotals, [*selections.keys, *keys], measures), "page-totals"
    )


def _build_chart_panel(
    chart: Chart, totals: DataFrame, by: Sequence[str], topic: str | None = None
) -> Panel:
    measures = (*chart.measures, "share") if chart.pie else chart.measures
    return Panel(
        chart.figures(totals, by), chart.labels, measures, chart.order(), topic
    )
