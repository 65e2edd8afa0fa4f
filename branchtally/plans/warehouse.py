"""The star schema as lazy DataFrames over the raw sources."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.operators.columns import quoted
from branchtally.operators.lookup import lookup, lookup_distinct, sample_for_skew
from branchtally.operators.sizes import bounded_tasks, fits_broadcast, input_bytes
from branchtally.plans import cleaning
from branchtally.plans.fact import FACT_TABLE, Benchmarks, with_sale_attributes
from branchtally.session import run_concurrently
from branchtally.sources.scratch import HIGH_COMPRESSION_CODEC, Scratch
from branchtally.sources.tables import read_source

DIMENSIONS = ("customers", "cities", "branches")


class Warehouse:
    """Provides the cleaned tables, their joins and the fact table. Sources are read lazily.

    When used as a context manager, it deletes its intermediate tables on exit. Persist any results needed later.
    """

    def __init__(self, spark: SparkSession, read_raw: Callable[[str], DataFrame]):
        self.spark = spark
        self.raw = cache(read_raw)
        self.scratch = Scratch()

    def __enter__(self) -> "Warehouse":
        return self

    def __exit__(self, *exc_info) -> None:
        self.scratch.__exit__(*exc_info)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, repair_mixed_encoding: bool = False
    ) -> "Warehouse":
        """Open the Parquet sources in ``data_dir``. ``repair_mixed_encoding`` also fixes partially mis-encoded text."""
        read = partial(read_source, spark, data_dir)
        return cls(
            spark,
            (
                (lambda name: cleaning.mended(read(name)))
                if repair_mixed_encoding
                else read
            ),
        )

    @classmethod
    def of(cls, sources: Mapping[str, DataFrame]) -> "Warehouse":
        """Build from the DataFrames named ``raw_sales``, ``raw_customers``, ``raw_cities`` and ``raw_branches``."""
        return cls(next(iter(sources.values())).sparkSession, sources.__getitem__)

    @cached_property
    def sales(self) -> DataFrame:
        """The cleaned sales."""
        return cleaning.clean_sales(self.raw("raw_sales"))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return cleaning.clean_customers(self.raw("raw_customers"))

    @cached_property
    def cities(self) -> DataFrame:
        """The city dimension."""
        return cleaning.clean_cities(self.raw("raw_cities"))

    @cached_property
    def branches(self) -> DataFrame:
        """The branch dimension."""
        return cleaning.clean_branches(self.raw("raw_branches"))

    @cached_property
    def stored_sales(self) -> DataFrame:
        """The cleaned sales, materialized once for jobs that scan them multiple times."""
        return self.scratch.store(self.sales, "sales")

    @cached_property
    def fact(self) -> DataFrame:
        """One row per cleaned sale with its customer, city, branch and derived columns."""
        fact, _ = self._build(reused=("cities", "branches"))
        return fact

    @cached_property
    def located_sales(self) -> DataFrame:
        """The fact table without branch names, tiers and rate differences, computed in a single pass."""
        return with_sale_attributes(self.with_city(self.with_customer(self.sales)))

    @cached_property
    def located_customers(self) -> DataFrame:
        """Customers joined to their home city, for reports that pre-aggregate sales by customer."""
        cities = _prefix_conflicting_columns(self.cities, "city", self.customers)
        return lookup(
            self.customers, cities, "city_id", match_nulls=True, spread_by="customer_id"
        )

    def using(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse with the given cleaned tables, such as ``customers``, overridden."""
        warehouse = Warehouse(self.spark, self.raw)
        vars(warehouse).update(tables, scratch=self.scratch)
        return warehouse

    def with_stored_dimensions(self, names: Sequence[str] = DIMENSIONS) -> "Warehouse":
        """Materialize the dimensions eagerly, for jobs that reuse them or join them to multiple batches."""
        jobs = {
            name: partial(self.scratch.store, getattr(self, name), name)
            for name in names
        }
        return self.using(**run_concurrently(self.spark, jobs))

    def tables(self) -> dict[str, DataFrame]:
        """Return the batch job's four output tables, keyed by the names downstream consumers expect."""
        fact, materialized = self._build(reused=DIMENSIONS)
        return {
            FACT_TABLE: fact,
            "dim_clientes": materialized.customers,
            "dim_ciudades": materialized.cities,
            "dim_sucursales": materialized.branches,
        }

    def star_join(self, sales: DataFrame) -> DataFrame:
        """Join the customer, home city and selling branch without dropping or duplicating sales."""
        return self.with_places(self.with_customer(sales))

    def with_customer(self, sales: DataFrame) -> DataFrame:
        """Join the customer's name, segment, strategic flag and city key. All are null for an unmatched customer."""
        customers = _prefix_conflicting_columns(self.customers, "customer", sales)
        return lookup(sales, customers, "customer_id", key_sample=self._sale_keys)

    def customer_sales(
        self,
        records: DataFrame,
        key_sample: DataFrame | None = None,
        **extra_columns: Column,
    ) -> DataFrame:
        """Clean the repaired sales records and join customers as ``with_customer`` does, in a single shuffle.

        ``extra_columns`` are evaluated before the source columns are cast. Passing a ``key_sample`` of
        ``id_cliente`` values avoids the scan that detects skewed customer keys.
        """
        customers = _prefix_conflicting_columns(
            self.customers,
            "customer",
            cleaning.parse_valid_sales(records.withColumns(extra_columns)),
        )
        customer_struct = F.struct(
            *[quoted(name) for name in customers.columns if name != "customer_id"]
        )
        dimension = customers.select(
            F.col("customer_id").alias("id_cliente"), customer_struct.alias("_customer")
        )
        joined = lookup_distinct(
            records, dimension, "id_cliente", "line_no", key_sample
        )
        return (
            cleaning.parse_valid_sales(joined.withColumns(extra_columns))
            .select("*", "_customer.*")
            .drop("_customer")
        )

    def with_places(self, sales: DataFrame) -> DataFrame:
        """Join the home city and selling branch to sales that already have customer columns."""
        return self.with_branch(self.with_city(sales))

    def with_city(self, sales: DataFrame) -> DataFrame:
        """Join the customer's home city. The join is null-safe: a null key matches the null-key row, if any."""
        city_keys = self._sale_keys.join(self.customers, "customer_id", "left")
        return lookup(
            sales,
            _prefix_conflicting_columns(self.cities, "city", sales),
            "city_id",
            match_nulls=True,
            key_sample=city_keys,
        )

    def with_branch(self, sales: DataFrame) -> DataFrame:
        """Join the selling branch and its manager. A null key matches the null-key row, if any."""
        branches = _prefix_conflicting_columns(
            self.branches.drop("branch_city_id"), "branch", sales
        )
        return lookup(
            sales, branches, "branch_id", match_nulls=True, key_sample=self._sale_keys
        )

    def with_branch_region(self, sales: DataFrame) -> DataFrame:
        """Add the selling branch's region as ``branch_region``."""
        branch_cities = self.branches.select("branch_id", "branch_city_id")
        regions = self.cities.selectExpr(
            "city_id AS branch_city_id", "region AS branch_region"
        )
        with_branch_city = lookup(
            sales,
            branch_cities,
            "branch_id",
            match_nulls=True,
            key_sample=self._sale_keys,
        )
        city_keys = self._sale_keys.join(branch_cities, "branch_id", "left")
        return lookup(
            with_branch_city,
            regions,
            "branch_city_id",
            match_nulls=True,
            key_sample=city_keys,
        )

    def _build(self, reused: Sequence[str]) -> tuple[DataFrame, "Warehouse"]:
        """Return the fact table and a warehouse with at least the ``reused`` dimensions materialized.

        A customer dimension too large to broadcast is joined in the shuffle that deduplicates the sales.
        Unless it is reused, it is read directly from its own deduplication shuffle.
        """
        raw_sales = self.raw("raw_sales")
        with bounded_tasks(self.spark, input_bytes(raw_sales)):
            if fits_broadcast(self.customers) or vars(self).keys() & {
                "sales",
                "stored_sales",
            }:
                jobs = {
                    "sales": lambda: Benchmarks.of(self.stored_sales),
                    "dimensions": self.with_stored_dimensions,
                }
                benchmarks, materialized = run_concurrently(self.spark, jobs).values()
                sales = materialized.with_customer(self.stored_sales)
            else:
                materialized = self.with_stored_dimensions(reused)
                sales = self.scratch.store(
                    materialized.customer_sales(cleaning.repair_records(raw_sales)),
                    "sales",
                    HIGH_COMPRESSION_CODEC,
                )
                benchmarks = Benchmarks.of(sales)
        return benchmarks.enrich(materialized.with_places(sales)), materialized

    @cached_property
    def _sale_keys(self) -> DataFrame:
        """A sample of the two raw join keys, used to detect skew without running the cleaning step."""
        return sample_for_skew(self.raw("raw_sales")).selectExpr(
            "id_cliente AS customer_id", "sucursal_venta AS branch_id"
        )


def _prefix_conflicting_columns(
    dimension: DataFrame, name: str, sales: DataFrame
) -> DataFrame:
    """Drop ``line_no`` and prefix non-key dimension columns that also exist in ``sales`` with ``name``."""
    conflicts = (set(dimension.columns) & set(sales.columns)) - {
        "line_no",
        f"{name}_id",
    }
    return dimension.drop("line_no").withColumnsRenamed(
        {column: f"{name}_{column}" for column in conflicts}
    )
