"""Stratified sampling with exact sample sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchtally.operators.sizes import shuffle_width
from branchtally.sources.scratch import materialize


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    sample_size: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Sample ``sample_size(n)`` of each stratum's n rows without replacement and add their sampling ``weight``.

    The rows with the lowest hash of seed and id are selected, so the sample is independent of row order and
    partitioning. To avoid sorting a whole stratum, the hash range is split into buckets. Their counts determine
    which buckets are needed, and only those are ranked, each independently. ``df`` is scanned twice.
    """
    bucket_bits = shuffle_width(df).bit_length() + 2
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), id_col))
    hashed = hashed.withColumn("_slice", F.shiftright("_lot", 64 - bucket_bits))

    stratum_window = Window.partitionBy(*strata)
    population = F.sum("count").over(stratum_window)
    target = F.least(sample_size(population), population)
    offset = F.sum("count").over(stratum_window.orderBy("_slice")) - F.col("count")
    buckets = hashed.groupBy(*strata, "_slice").count()
    quotas = buckets.select(
        *strata,
        "_slice",
        (target - offset).alias("_quota"),
        (population / target).alias("weight")
    )
    positive_quotas = materialize(quotas.filter("_quota > 0"), "quotas")

    row_number = F.row_number().over(
        Window.partitionBy(*strata, "_slice").orderBy("_lot", id_col)
    )
    ranked = hashed.join(positive_quotas, [*strata, "_slice"]).withColumn(
        "_place", row_number
    )
    return ranked.filter("_place <= _quota").select(*df.columns, "weight")
