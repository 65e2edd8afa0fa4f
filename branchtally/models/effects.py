"""Least-squares decomposition of the rate into product, segment and branch effects.

Sales are aggregated per pair of factor levels to build the sparse normal equations. These are solved by conjugate
gradients with a Jacobi preconditioner (each level's sales count), using the variant that needs one matrix-vector
product and one reduction per iteration (Chronopoulos and Gear, 1989). The matrix and all vectors are DataFrames, so
the solver scales to any number of levels. Branches that are nearly collinear with a product add only a few iterations.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.operators.columns import union_all
from branchtally.sources.scratch import Scratch, materialize

FACTORS = ("product", "segment", "branch")

# Absolute and relative tolerances on each level's mean residual. The relative one applies when the rates are
# too large to reach the absolute one in double precision.
_TOLERANCE = 5e-8
_PRECISION = 1e-13


def rate_effects(sales: DataFrame) -> DataFrame:
    """Return the sales count, mean rate and fitted effect for every level of every factor.

    Segment and branch effects are centred to a sales-weighted mean of zero, so product effects absorb the intercept.
    """
    rates = sales.selectExpr(
        "product", "segment", "string(branch_id) AS branch", "rate"
    ).dropna(subset=list(FACTORS))
    cells = (
        rates.groupBy(*FACTORS)
        .agg(F.count("rate").alias("n"), F.sum("rate").alias("rates"))
        .filter("n > 0")
    )
    with Scratch() as scratch:
        cells = scratch.store(cells, "rate-cells")
        levels = cells.unpivot(
            ["n", "rates"], list(FACTORS), "factor", "level"
        ).groupBy("factor", "level")
        levels = levels.agg(
            F.sum("n").alias("n_sales"), F.expr("sum(rates) / sum(n) AS mean_rate")
        )
        levels = levels.withColumn("id", F.xxhash64("factor", "level"))
        solution = _solve(
            scratch.store(_normal_matrix(cells), "rate-pairs"), levels, scratch
        )
        fitted = materialize(levels.join(solution, "id").drop("id"), "rate-effects")

    means = dict(
        fitted.groupBy("factor")
        .agg(F.expr("sum(effect * n_sales) / sum(n_sales)"))
        .collect()
    )
    segment_mean = means.get("segment", 0.0)
    branch_mean = means.get("branch", 0.0)
    offsets = {
        "product": segment_mean + branch_mean,
        "segment": -segment_mean,
        "branch": -branch_mean,
    }
    offset = F.create_map(*[F.lit(item) for pair in offsets.items() for item in pair])[
        F.col("factor")
    ]
    return fitted.withColumn("effect", F.col("effect") + offset)


def _normal_matrix(cells: DataFrame) -> DataFrame:
    """Build the sparse normal matrix, where ``n`` counts the sales with both level ``id`` and level ``other``."""
    level_ids = [f"xxhash64('{factor}', {factor})" for factor in FACTORS]
    pairs = ", ".join(
        f"{row}, {column}" for row, column in product(level_ids, level_ids)
    )
    entries = cells.selectExpr(
        "n", f"stack({len(level_ids) ** 2}, {pairs}) AS (id, other)"
    )
    return entries.groupBy("id", "other").agg(F.sum("n").alias("n"))


def _solve(matrix: DataFrame, levels: DataFrame, scratch: Scratch) -> DataFrame:
    """Solve for each level's ``effect``, iterating until every mean ``residual`` is within tolerance of zero."""
    zeros = [f"0D AS {name}" for name in ("effect", "direction", "direction_image")]
    vectors = levels.selectExpr("id", "n_sales", "mean_rate AS residual", *zeros)
    checkpoints = []
    tolerance = None
    previous = None
    n_iterations = 0
    while True:
        state = scratch.store(_with_matrix_product(vectors, matrix), "rate-solver")
        scratch.free(*checkpoints)
        checkpoints = [state]
        agg_exprs = (
            "count(*)",
            "max(abs(residual))",
            "sum(n_sales * residual * residual)",
            "sum(residual * image)",
        )
        n_levels, max_residual, sq_norm, curvature = state.selectExpr(
            *agg_exprs
        ).first()
        tolerance = tolerance or max(_TOLERANCE, _PRECISION * (max_residual or 0))
        if not n_levels or max_residual <= tolerance:
            return state.select("id", "effect")
        # In exact arithmetic, conjugate gradients converges in at most n_levels iterations.
        if (n_iterations := n_iterations + 1) > 10 * n_levels:
            raise ArithmeticError("The rates are beyond what doubles can fit.")

        beta = sq_norm / previous[0] if previous else 0.0
        step_size = sq_norm / (
            curvature - (beta * sq_norm / previous[1] if previous else 0.0)
        )
        previous = sq_norm, step_size
        direction = F.col("residual") + beta * F.col("direction")
        direction_image = F.col("image") + beta * F.col("direction_image")
        vectors = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": F.col("residual")
                - step_size * direction_image / F.col("n_sales"),
                "direction": direction,
                "direction_image": direction_image,
            }
        ).drop("image")


def _with_matrix_product(vectors: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add an ``image`` column holding the product of ``matrix`` and the ``residual`` vector."""
    terms = matrix.join(vectors.selectExpr("id AS other", "residual"), "other")
    combined = union_all([vectors, terms.selectExpr("id", "n * residual AS image")])
    return combined.groupBy("id").agg(
        *[F.sum(name).alias(name) for name in combined.columns[1:]]
    )
