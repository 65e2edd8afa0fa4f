"""Check reports and audits against hand-calculated results for the small bank dataset in ``test_etl``.

The dashboard shows six of the dataset's nine sales, all in the first quarter of 2024:

    line  customer  segment  region      day    product      amount  profit  branch
    1, 3  1         premium  Centro      3/1    hipotecario  100     10      Norte
    4     2         masivo   Región Sur  10/1   cdt          200     20      Sur
    5     2         masivo   Región Sur  17/1   cdt          300     30      Plaza, which has no manager
    6     1         premium  Centro      24/1   Libranza     400     60      unknown
    10    2         masivo   Región Sur  15/2   cdt          700     5       Sur
"""

import csv
from datetime import date
from pathlib import Path

import pytest

from branchtally.catalog import QUERIES
from tests import test_etl
from tests.support import assert_same_rows, collect_tuples, write_source

# Per query: the columns to compare, then the expected rows. Long results are first filtered by ``REPORT_FILTERS``.
EXPECTED = {
    "branch_weekly_series": [
        "week_start n_sales profit moving_average change_pct",
        (date(2024, 1, 8), 1, 20, 20, None),
        (date(2024, 1, 15), 0, 0, 10, -100),
        (date(2024, 1, 22), 0, 0, 20 / 3, None),
        (date(2024, 1, 29), 0, 0, 5, None),
        (date(2024, 2, 5), 1, 60, 15, None),
    ],
    "product_monthly_growth": [
        "product month profit month_growth_pct year_growth_pct year_to_date",
        ("hipotecario", 1, 20, None, None, 20),
        ("Libranza", 1, 60, None, None, 60),
        ("cdt", 1, 50, None, None, 50),
        ("cdt", 2, 5, -90, None, 55),
    ],
    "branch_rank_by_quarter": [
        "quarter branch manager profit rank previous_rank",
        (1, "Sur", "Rodriguez", 25, 1, None),
        (1, "Norte", "Rodríguez", 20, 2, None),
    ],
    "branch_customer_counts": [
        "branch_id n_sales n_customers n_strategic n_new n_exclusive",
        (100, 2, 1, 1, 1, 0),
        (200, 2, 1, 0, 1, 0),
        (300, 1, 1, 0, 1, 0),
        (999, 1, 1, 1, 1, 0),
    ],
    "best_worst_month_by_branch": [
        "branch n_months best_month best_profit worst_month worst_profit",
        ("Norte", 1, "Enero", 20, "Enero", 20),
        ("Sur", 2, "Enero", 20, "Febrero", 5),
        ("Plaza", 1, "Enero", 30, "Enero", 30),
    ],
    "customer_summary": [
        "customer_id segment n_sales amount profit mean_rate n_products main_product",
        (1, "premium", 3, 600, 80, 0.35 / 3, 2, "Libranza"),
        (2, "masivo", 3, 1200, 55, 0.03, 1, "cdt"),
        (3, "masivo", 1, 500, 30, None, 1, "libranza"),
        (4, None, 1, 0, 0, 0.05, 0, None),
        (9, None, 1, 600, 60, 0.16, 1, "hipotecario"),
    ],
    "top_customers": [
        "segment rank customer_id n_sales amount profit",
        ("premium", 1, 1, 3, 600, 80),
        ("masivo", 1, 2, 3, 1200, 55),
    ],
    "profit_concentration": [
        "percentile n_customers n_strategic profit cumulative_share",
        (50, 1, 1, 80, 80 / 135),
        (100, 1, 0, 55, 1),
    ],
    "geography_drilldown": [
        "level region department city n_sales profit parent_share",
        ("total", None, None, None, 6, 135, None),
        ("region", "Centro", None, None, 3, 80, 80 / 135),
        ("region", "Región Sur", None, None, 3, 55, 55 / 135),
        ("department", "Centro", "Cundinamarca", None, 3, 80, 1),
        ("department", "Región Sur", "Tolima", None, 3, 55, 1),
        ("city", "Centro", "Cundinamarca", "Bogotá", 3, 80, 1),
        ("city", "Región Sur", "Tolima", "Ibagué", 3, 55, 1),
    ],
    "region_flows": [
        "home_region branch_region n_sales n_customers profit sales_share",
        ("Centro", "Región Sur", 2, 1, 20, 2 / 3),
        ("Centro", None, 1, 1, 60, 1 / 3),
        ("Región Sur", "Centro", 3, 1, 55, 1),
    ],
    "dashboard_cube": [
        "region product_type n_sales n_customers amount profit strategic_sales mean_rate",
        (None, None, 6, 2, 1800, 135, 3, 0.44 / 6),
        (None, "Crédito", 2, 1, 200, 20, 2, 0.1),
        (None, "Inversión", 4, 2, 1600, 115, 1, 0.06),
        ("Centro", None, 3, 1, 600, 80, 3, 0.35 / 3),
        ("Centro", "Crédito", 2, 1, 200, 20, 2, 0.1),
        ("Centro", "Inversión", 1, 1, 400, 60, 1, 0.15),
        ("Región Sur", None, 3, 1, 1200, 55, 0, 0.03),
        ("Región Sur", "Inversión", 3, 1, 1200, 55, 0, 0.03),
    ],
    "tiers_within_product": [
        "product product_tier amount_tier q1 q3 n_sales amount",
        ("hipotecario", "Bajo", "Bajo", 100, 350, 2, 200),
        ("hipotecario", "Alto", "Alto", 100, 350, 1, 600),
        ("cdt", "Bajo", "Medio", 250, 500, 1, 200),
        ("cdt", "Medio", "Medio", 250, 500, 1, 300),
        ("cdt", "Alto", "Alto", 250, 500, 1, 700),
        ("Libranza", "Bajo", "Medio", 400, 400, 1, 400),
        ("libranza", "Bajo", "Medio", 500, 500, 1, 500),
    ],
    "product_cross_holding": [
        "segment product other_product n_both n_holders attach_rate lift",
        ("premium", "hipotecario", "Libranza", 1, 1, 1, 1),
        ("premium", "Libranza", "hipotecario", 1, 1, 1, 1),
    ],
    "profit_by_segment_at_sale": [
        "segment n_sales amount profit n_moved",
        ("premium", 5, 1600, 115, 0),
        ("masivo", 2, 700, 50, 1),
        (None, 2, 600, 60, 0),
    ],
    "customer_retention": [
        "segment cohort_start quarters_since cohort_size retention profit_per_customer",
        ("premium", date(2024, 1, 1), 0, 1, 1, 80),
        ("masivo", date(2024, 1, 1), 0, 1, 1, 55),
    ],
    "source_profile": [
        "column_name n_rows n_missing n_distinct max_length top_value top_count",
        ("id_sucursal", 4, 0, 3, 3, "200", 2),
        ("sucursal", 4, 0, 4, 5, "Copia", 1),
        ("ciudad", 4, 0, 2, 2, "10", 3),
        ("gerente", 4, 1, 3, 10, "Otro", 1),
    ],
    "dimension_conflicts": [
        "table_name kept_line_no key_value n_rows n_versions differing",
        ("raw_customers", 2, 2, 2, 2, "city_id,is_strategic,segment"),
        ("raw_cities", 2, 20, 2, 2, "city,department,region"),
        ("raw_branches", 2, 200, 2, 2, "branch,manager"),
    ],
    "unmatched_keys": [
        "lookup key_value n_sales amount profit",
        ("customer", 9, 1, 600, 60),
        ("city", 99, 1, 500, 30),
        ("branch", 999, 1, 400, 60),
    ],
    "hidden_sales": [
        "status n_sales amount profit sales_share",
        ("shown", 6, 1800, 135, 6 / 9),
        ("unknown_customer", 1, 600, 60, 1 / 9),
        ("no_segment", 1, 0, 0, 1 / 9),
        ("no_region", 1, 500, 30, 1 / 9),
    ],
    "double_counted_sales": ["line_no first_line_no differing", (3, 1, "fecha")],
    "spelling_variants": [
        "column_name value folded usual_value mistyped n_sales profit",
        ("product", "Libranza", "libranza", "Libranza", True, 1, 60),
        ("product", "libranza", "libranza", "Libranza", False, 1, 30),
        ("manager", "Rodríguez", "rodriguez", "Rodríguez", False, 4, 50),
        ("manager", "Rodriguez", "rodriguez", "Rodríguez", False, 3, 85),
    ],
}
REPORT_FILTERS = {
    "branch_weekly_series": "branch_id = 200",
    "dashboard_cube": "year IS NULL AND segment IS NULL",
    "source_profile": "table_name = 'raw_branches'",
}


def cast_ints_to_floats(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(float(value) if type(value) is int else value for value in row)
        for row in rows
    ]


def test_flags_rates_beyond_three_standard_deviations_as_outliers(spark, tmp_path):
    rates = enumerate(["0.26"] + ["0.1"] * 15)
    sales = [
        (line_no, line_no, "3/1/2024", "cdt", "1", "1", rate, 1, None)
        for line_no, rate in rates
    ]
    write_source(tmp_path, "raw_sales", sales)
    outliers_df = QUERIES["rate_outliers"](spark, str(tmp_path)).select(
        "line_no", "rate_diff", "z_score"
    )
    assert_same_rows(collect_tuples(outliers_df), [(0, 0.15, 0.15 / 0.04)])
