"""Skew-resistant many-to-one left joins."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.operators.columns import quoted, text_columns
from branchtally.operators.dedup import deduplicate_rows
from branchtally.operators.packed_text import pack_columns, unpack_columns
from branchtally.operators.sizes import fits_broadcast, shuffle_width

_SAMPLE_FRACTION = 0.01
# Salt bucket size as a fraction of an average partition, small enough for hashing to spread a hot key evenly.
_SALT_BUCKET_FRACTION = 1 / 32


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    match_nulls: bool = False,
    spread_by: str = "line_no",
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``dimension`` on ``key``.

    A dimension within the broadcast threshold is left for Spark to broadcast. A larger one uses a shuffle
    join: hot keys are salted by the ``spread_by`` column, and only their dimension rows are replicated.
    Pass a ``key_sample`` if one is cheaper to obtain than by computing ``df``. It affects only how the join
    is partitioned, never its result.
    """
    left = df
    right = dimension.withColumnRenamed(key, "_key")
    condition = f"{key} <=> _key" if match_nulls else f"{key} = _key"
    if not fits_broadcast(dimension):
        if hot_keys := _hot_keys(
            sample_for_skew(df) if key_sample is None else key_sample, key
        ):
            bucket_counts = (
                "map("
                + ", ".join(
                    f"{key_hash}L, {count}" for key_hash, count in hot_keys.items()
                )
                + ")"
            )
            salt = f"coalesce(pmod(hash({spread_by}), {bucket_counts}[xxhash64({key})]), 0)"
            salts = f"sequence(0, coalesce({bucket_counts}[xxhash64(_key)] - 1, 0))"
            left = left.withColumn("_salt", F.expr(salt))
            right = right.withColumn("_copy", F.explode(F.expr(salts)))
            condition += " AND _salt = _copy"
    return left.join(right, F.expr(condition), "left").drop("_key", "_salt", "_copy")


def lookup_distinct(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    order_col: str,
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Apply ``deduplicate_rows`` and then ``lookup``, sharing a single shuffle.

    Duplicates have the same join key, so the join's shuffle also co-locates them. Rows with hot keys, including
    heavily duplicated rows, are instead shuffled on all their columns, and their few dimension rows are broadcast.
    String columns are packed into one column to reduce the shuffle size.
    """
    if fits_broadcast(dimension):
        return lookup(deduplicate_rows(df, order_col), dimension, key)
    hot_hashes = list(
        _hot_keys(
            sample_for_skew(df.select(key)) if key_sample is None else key_sample, key
        )
    )
    right = dimension.withColumnRenamed(key, "_key")
    condition = F.expr(f"{key} = _key")
    is_hot = F.xxhash64(key).isin(hot_hashes)
    text_cols = [name for name in text_columns(df) if name not in (key, order_col)]
    packed = df.select(
        *[quoted(name) for name in df.columns if name not in text_cols],
        pack_columns(text_cols).alias("_packed"),
    )
    joined = deduplicate_rows(packed.filter(~is_hot).repartition(key), order_col).join(
        right, condition, "left"
    )
    if hot_hashes:
        hot_dim = F.broadcast(right.filter(F.xxhash64("_key").isin(hot_hashes)))
        joined = joined.unionByName(
            deduplicate_rows(packed.filter(is_hot), order_col).join(
                hot_dim, condition, "left"
            )
        )
    output_cols = [*df.drop(order_col).columns, order_col, *dimension.drop(key).columns]
    return joined.withColumns(unpack_columns(F.col("_packed"), text_cols)).select(
        *map(quoted, output_cols)
    )


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys."""
    return df.sample(_SAMPLE_FRACTION, seed=0)


def _hot_keys(sample: DataFrame, key: str) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets it needs.

    A key is hot if it would fill at least half an average partition, so there are at most twice as many hot keys
    as partitions.
    """
    if sample.isStreaming:
        return {}
    n_partitions = shuffle_width(sample)
    counts = sample.select(F.xxhash64(key).alias("hash")).rollup("hash").count()
    top_counts = dict(
        counts.orderBy(F.desc("count"), "hash").limit(2 * n_partitions + 1).collect()
    )
    avg_partition_rows = top_counts.pop(None, 0) / n_partitions
    ratios = {
        key_hash: count / avg_partition_rows for key_hash, count in top_counts.items()
    }
    return {
        key_hash: math.ceil(ratio / _SALT_BUCKET_FRACTION)
        for key_hash, ratio in ratios.items()
        if ratio >= 1 / 2
    }
