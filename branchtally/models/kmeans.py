"""K-means on a few standardised features.

Random initialisation can waste a cluster on a single outlier such as a collective account, and every restart on
the full dataset costs many passes. Instead, one pass aggregates the points into a coarse grid of bounded size,
where restarts run cheaply on the driver. Lloyd's algorithm then refines the best result on all points, usually
in two passes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centres = list[list[float]]

# Grid cells are a quarter of a standard deviation wide, clamped to five standard deviations from the mean.
_GRID_CELL = "greatest(-20, least(20, floor({} * 4)))"
_NUM_STARTS = 12
_MAX_PASSES = 100


def with_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int = 5,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Add a ``cluster`` column with ids from 0 to k - 1.

    At most a ``tolerance`` fraction of the rows is closer to another cluster's mean. All k clusters are used
    unless there are fewer distinct points. ``df`` should be materialized.
    """
    scaled_cols = [f"_{name}" for name in features]
    points = df.withColumns(dict(zip(scaled_cols, _standardize_features(df, features))))
    centres = _init_centres_from_grid(
        points, scaled_cols, k, np.random.default_rng(seed)
    )
    if not centres:
        return df.withColumn("cluster", F.lit(0))
    centres = _refine_centres(points, scaled_cols, centres, k, tolerance)
    return points.select(
        *df.columns, _nearest_centre(scaled_cols, centres)["cluster"].alias("cluster")
    )


def _standardize_features(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = [
        f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in features
    ]
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, df.selectExpr(*moments).first())
    ]


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``cluster`` id."""
    candidates = []
    for cluster_id, centre in enumerate(centres):
        diffs = [f"({name} - {coord:.17e})" for name, coord in zip(features, centre)]
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(f"struct({distance} AS distance, {cluster_id} AS cluster)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _init_centres_from_grid(
    points: DataFrame, features: Sequence[str], k: int, rng: np.random.Generator
) -> Centres:
    grid = points.groupBy(*[F.expr(_GRID_CELL.format(name)) for name in features])
    cells = sorted(
        grid.agg(
            F.array(*map(F.avg, features)).alias("place"), F.count("*").alias("weight")
        ).collect()
    )
    coords = np.array([cell.place for cell in cells])
    weights = np.array([cell.weight for cell in cells])
    if len(cells) <= k:
        return coords.tolist()
    initial_centres = [
        rng.choice(coords, k, replace=False, p=weights / weights.sum())
        for _ in range(_NUM_STARTS)
    ]
    return min(
        _run_weighted_lloyd(coords, weights, centres) for centres in initial_centres
    )[1]


def _run_weighted_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, Centres]:
    """Run weighted Lloyd iterations and return the cost and the centres."""
    labels = None
    for _ in range(_MAX_PASSES):
        distances = (
            (points**2).sum(axis=1, keepdims=True)
            - 2 * points @ centres.T
            + (centres**2).sum(axis=1)
        )
        labels, prev_labels = distances.argmin(axis=1), labels
        if np.array_equal(labels, prev_labels):
            break
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return float(weights @ distances.min(axis=1)), centres.tolist()


def _refine_centres(
    points: DataFrame,
    features: Sequence[str],
    centres: Centres,
    k: int,
    tolerance: float,
) -> Centres:
    """Run Lloyd iterations on all points until the fraction of reassigned points is within ``tolerance``."""
    prev_centres = None
    for _ in range(_MAX_PASSES):
        clusters = _describe_clusters(
            points, features, centres, prev_centres or centres
        )
        means = [cluster.mean for cluster in clusters]
        splittable = [cluster.cluster for cluster in clusters if cluster.divisible]
        reassigned_fraction = sum(cluster.moved for cluster in clusters) / sum(
            cluster.size for cluster in clusters
        )
        if len(clusters) < k and splittable:
            # Reseed an empty cluster with the point farthest from its nearest centre.
            candidates = points.filter(
                _nearest_centre(features, centres)["cluster"].isin(splittable)
            ).select(*features)
            farthest = candidates.orderBy(
                _nearest_centre(features, means)["distance"].desc(), *features
            ).first()
            prev_centres, centres = None, [*means, list(farthest)]
        elif prev_centres and reassigned_fraction <= tolerance:
            return prev_centres
        else:
            prev_centres, centres = [
                centres[cluster.cluster] for cluster in clusters
            ], means
    raise ArithmeticError(
        f"The clusters did not settle within {_MAX_PASSES} passes; allow a larger tolerance."
    )


def _describe_clusters(
    points: DataFrame, features: Sequence[str], centres: Centres, prev_centres: Centres
) -> list[Row]:
    """Collect each non-empty cluster's size, mean, count of newly assigned points and whether its points differ."""
    label, prev_label = (
        _nearest_centre(features, centre_set)["cluster"]
        for centre_set in (centres, prev_centres)
    )
    assigned = points.select(
        *features, label.alias("cluster"), prev_label.alias("before")
    )
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, features)).alias("mean"),
        F.expr("count_if(cluster <> before) AS moved"),
        F.expr(" OR ".join(f"min({name}) < max({name})" for name in features)).alias(
            "divisible"
        ),
    )
    return sorted(clusters.collect())
