"""Compute the derived columns of the sales fact table, and read and write the table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.functions.classes import amount_tier, product_type
from branchtally.functions.periods import calendar_parts
from branchtally.operators.columns import quoted
from branchtally.operators.lookup import lookup, sample_for_skew
from branchtally.operators.quantiles import exact_quantiles
from branchtally.schemas import FACT_SCHEMA
from branchtally.session import run_concurrently
from branchtally.sources import SourceError, files
from branchtally.sources.scratch import materialize
from branchtally.sources.tables import (
    replace_table,
    require_columns,
    require_complete_table,
)

FACT_TABLE = "hechos_ventas"

# Composite key that replaces ``line_no`` in a fact table built from delivered files.
FILE_KEY = ("file_id", "record_no")
# Column metadata key that holds an extra column's original name in the source.
HEADER_NAME = "header"


def with_sale_attributes(sales: DataFrame) -> DataFrame:
    """Add the row-level derived columns: product type and calendar fields."""
    return sales.withColumns(
        {
            "product_type": product_type(F.col("product")),
            **calendar_parts(F.col("sale_date")),
        }
    )


def tier_edges(sales: DataFrame) -> tuple[float | None, float | None]:
    """Return the exact first and third quartiles of all amounts."""
    quartiles = exact_quantiles(sales, "amount").first()
    return quartiles.q1, quartiles.q3


def with_amount_tier(
    sales: DataFrame, edges: tuple[float | None, float | None]
) -> DataFrame:
    """Add each sale's amount tier using the given bin edges."""
    return sales.withColumn(
        "amount_tier", amount_tier(F.col("amount"), *map(F.lit, edges))
    )


def product_mean_rates(sales: DataFrame) -> DataFrame:
    """Return the unweighted mean rate per product, materialized so Spark knows its size when planning the join."""
    return materialize(
        sales.groupBy("product").agg(F.avg("rate").alias("_product_rate")),
        "product-rates",
    )


def with_rate_diff(
    sales: DataFrame, mean_rates: DataFrame, key_sample: DataFrame | None = None
) -> DataFrame:
    """Add ``rate_diff``, the sale's rate minus its product's mean rate; null if the product or rate is null.

    Uses a join because a window would shuffle the whole table into about six partitions.
    """
    joined = lookup(sales, mean_rates, "product", key_sample=key_sample)
    return joined.withColumn("rate_diff", F.expr("rate - _product_rate")).drop(
        "_product_rate"
    )


@dataclass(frozen=True)
class Benchmarks:
    """Table-wide statistics used to derive each sale's amount tier and rate difference."""

    sales: DataFrame
    edges: tuple[float | None, float | None]
    mean_rates: DataFrame

    @classmethod
    def of(cls, sales: DataFrame) -> "Benchmarks":
        """Compute the statistics from a stored table of clean sales."""
        jobs = {
            "edges": lambda: tier_edges(sales),
            "mean_rates": lambda: product_mean_rates(sales),
        }
        return cls(sales, **run_concurrently(sales.sparkSession, jobs))

    def enrich(self, joined_sales: DataFrame) -> DataFrame:
        """Add all seven derived columns to joined sales; pass-through source columns come last."""
        sales_with_rate_diff = with_rate_diff(
            joined_sales, self.mean_rates, key_sample=sample_for_skew(self.sales)
        )
        fact = with_sale_attributes(with_amount_tier(sales_with_rate_diff, self.edges))
        return fact.select(
            *FACT_SCHEMA.names,
            *[
                quoted(name)
                for name in joined_sales.columns
                if name not in FACT_SCHEMA.names
            ],
        )


def store_fact(fact: DataFrame, warehouse_dir: str) -> DataFrame:
    """Overwrite the stored fact table, partitioned by year to allow partition pruning."""
    return replace_table(fact, warehouse_dir, FACT_TABLE, partition_by=["year"])


def read_fact(
    spark: SparkSession, warehouse_dir: str, extras: bool = False
) -> DataFrame:
    """Read the fact table and validate its schema. Set ``extras`` to include pass-through columns."""
    path = f"{warehouse_dir}/{FACT_TABLE}"
    require_complete_table(spark, path)
    declared_schema_df = spark.read.schema(FACT_SCHEMA).parquet(path)
    fact = (
        spark.read.parquet(path)
        if files.read_parquet_column_names(declared_schema_df)
        else declared_schema_df
    )
    if "line_no" not in fact.columns and set(FILE_KEY) <= set(fact.columns):
        fact = fact.withColumn("line_no", F.struct(*FILE_KEY)).drop(*FILE_KEY)
    require_columns(path, fact.columns, FACT_SCHEMA.names)
    if mismatched_columns := [
        field.name
        for field in FACT_SCHEMA.fields[1:]
        if fact.schema[field.name].dataType != field.dataType
    ]:
        raise SourceError(
            f"{path} has other types than declared in the columns {', '.join(mismatched_columns)}."
        )
    return fact.select(
        *FACT_SCHEMA.names, *map(quoted, extra_columns(fact).values() if extras else ())
    )


def extra_columns(fact: DataFrame) -> dict[str, str]:
    """Map each pass-through column's original source name to its name in the fact table."""
    declared_columns = {
        *FACT_SCHEMA.names,
        *(() if "line_no" in fact.columns else FILE_KEY),
    }
    extra_fields = [
        field for field in fact.schema if field.name not in declared_columns
    ]
    return {
        field.metadata.get(HEADER_NAME, field.name): field.name
        for field in extra_fields
    }
