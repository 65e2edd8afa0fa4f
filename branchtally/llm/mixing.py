"""Resampling of sources to target mixture weights, using only built-in operations.

Sizes are summed per source, and each source gets a target size and a corresponding sampling rate. A document is emitted
``floor(rate)`` times, plus once more if its hash falls below the rate's fractional part. Sums are pre-aggregated before
the shuffle and hot sources are salted, so neither one huge source nor millions of small ones overload a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchtally.llm.corpus import (
    integer_range,
    id_order,
    text_or_empty,
    row_struct,
    word_count,
)
from branchtally.operators.lookup import lookup
from branchtally.operators.ranking import with_position
from branchtally.sources.scratch import Scratch, materialize

Weights = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` to a table that has one row per ``source``, with its ``source_size``."""


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name. The key ``None`` matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_position(sources, "place", [F.asc_nulls_last("source")])
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("place") - 1) % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("place")

    return add_weights


@dataclass(frozen=True)
class Mix:
    """Settings to allocate ``volume`` times the corpus size by weight, up to ``max_rate`` times each source's size.

    Sampling variance can put a small source far from its target, so sampling is tried with ``draws`` seeds and the
    closest draw is used. With ``draws=1``, documents are sampled independently. ``size`` computes a text's size.
    """

    weights: Weights
    volume: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    draws: int = 16
    size: Callable[[Column], Column] = word_count


def mix_sources(documents: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each input row, with all its columns, by the number of copies given by ``mix_counts``."""
    with Scratch() as scratch:
        rates = _source_rates(
            scratch.store(_document_sizes(documents, mix), "sizes"), mix
        )
    rows = _with_copies(
        documents.select("source", _sampling_hash(mix), row_struct(documents)), rates
    )
    return rows.select("row", F.explode(integer_range(0, F.col("copies")))).select(
        "row.*"
    )


def mix_counts(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return ``doc_id``, ``size``, ``copies``, ``source``, ``source_size``, ``target`` and ``rate`` per input row.

    The null source is treated like any other. A source with no weight or no words has rate 0. Sampling hashes depend
    only on the seed, id and text, so results are deterministic under any partitioning and equal for duplicate rows.
    """
    sizes = materialize(_document_sizes(documents, mix), "sizes")
    rows = _with_copies(sizes, _source_rates(sizes, mix))
    return rows.select(
        "doc_id", "size", "copies", "source", "source_size", "target", "rate"
    )


def _sampling_hash(mix: Mix) -> Column:
    return F.xxhash64(F.lit(mix.seed), id_order(), text_or_empty()).alias("coin")


def _document_sizes(documents: DataFrame, mix: Mix) -> DataFrame:
    return documents.select(
        "doc_id", "source", mix.size(text_or_empty()).alias("size"), _sampling_hash(mix)
    )


def _copy_count(draw: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64("coin", draw), 11) / 2.0**53
    return (F.floor("rate") + (uniform < F.col("rate") % 1).cast("long")).cast("int")


def _with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    return lookup(df, rates, "source", match_nulls=True, spread_by="coin")


def _with_copies(df: DataFrame, rates: DataFrame) -> DataFrame:
    return _with_rates(df, rates).withColumn("copies", _copy_count(F.col("draw")))


def _source_rates(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Return each source's ``source_size``, ``target``, ``rate`` and the ``draw`` closest to the target."""
    with Scratch() as scratch:
        sources = scratch.store(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
        )
        weighted = scratch.store(mix.weights(sources), "weights")
        targets = weighted.select(
            "source", "source_size", _target_size(weighted, mix).alias("target")
        )
        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        rates = scratch.store(targets.withColumn("rate", rate), "rates")

        def score_draw(draw: Column) -> Column:
            abs_error = F.abs(
                F.sum(F.col("size") * _copy_count(draw)) - F.col("target")
            )
            return F.struct(abs_error.alias("miss"), draw.alias("draw"))

        best_draw = F.array_min(
            F.array(*[score_draw(F.lit(draw)) for draw in range(mix.draws)])
        )["draw"]
        return materialize(
            _with_rates(sizes, rates)
            .groupBy(rates.columns)
            .agg(best_draw.alias("draw")),
            "draws",
        )


def _target_size(sources: DataFrame, mix: Mix) -> Column:
    """Allocate the volume by weight, redistributing any excess until no source exceeds its size limit."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(mix.max_rate)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= limit)
        totals = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        )
        corpus_size, capped_size, uncapped_weight = sources.agg(*totals).first()
        next_scale = (
            (mix.volume * corpus_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            return F.least(weight * scale, limit)
        scale = next_scale
