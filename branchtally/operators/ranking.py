"""Row numbering that avoids moving a large table into a single partition. Sort orders must have no ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchtally.operators.columns import quoted
from branchtally.operators.sizes import fits_one_task
from branchtally.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    Scratch,
    materialize,
    get_results_scratch,
)

Order = Sequence[Column | str]


def top_rows(
    df: DataFrame, order: Order, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``rank``.

    Spark applies the limit within each partition before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def with_position(
    report: DataFrame, name: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, using a plain window if the report fits in one task.

    If its input is too large to guarantee that, the report is materialized and its own size is checked.
    """
    if not fits_one_task(report):
        report = materialize(report, "report")
    if fits_one_task(report):
        return report.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return (
        number_rows(report, name, order, by)
        .withColumn(name, F.col(name).cast("int"))
        .drop("group_size")
    )


def number_rows(
    df: DataFrame, name: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, and ``group_size``, using a distributed sort.

    Group keys must be non-null. The input is materialized first, because a floating-point sum recomputed after
    a failure can differ in its last digit and move the row to a different range partition.
    """
    with Scratch() as scratch:
        sorted_df = (
            scratch.store(df, "unsorted")
            .repartitionByRange(*by, *order)
            .sortWithinPartitions(*by, *order)
        )
        indexed = sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
        return number_runs(indexed, name, ["_range"], by).drop("_range")


def number_runs(
    df: DataFrame,
    name: str,
    run_cols: Sequence[str],
    by: Sequence[str] = (),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Convert each row's ``_place`` index within its run (e.g. a sorted range or file split) to a 1-based row number.

    Runs are ordered by ``run_cols``. Indices are materialized so that a task retry cannot change them, then
    offset by the total length of the preceding runs. The window processes only one row per run.
    """
    scratch = scratch or get_results_scratch()
    indexed = scratch.store(df, "runs", HIGH_COMPRESSION_CODEC)
    agg_exprs = F.expr("max(_place) - min(_place) + 1 AS _length"), F.expr(
        "max(_place) AS _last"
    )
    runs = indexed.groupBy(*by, *run_cols).agg(*agg_exprs)
    window = Window.partitionBy(*by)
    offsets = runs.select(
        *by,
        *run_cols,
        (F.sum("_length").over(window.orderBy(*run_cols)) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_length").over(window).alias("group_size"),
    )
    # Materialize the offsets so that Spark knows their size and can broadcast them instead of shuffling the rows.
    joined = indexed.join(scratch.store(offsets, "run-shifts"), [*by, *run_cols])
    row_number = (F.col("_place") + F.col("_shift")).alias(name)
    return joined.select(*map(quoted, df.columns), row_number, "group_size").drop(
        "_place"
    )
