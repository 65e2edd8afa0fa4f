"""Profit estimation from a sale's amount, rate and product.

Profit is modelled as a product-specific share of the interest (amount times rate). If the rate is missing, the
model falls back to the product's average margin on the amount. Both are fitted on margins rather than absolute
profit, so large sales do not dominate, and estimates for rare products are shrunk toward the global estimates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.operators.lookup import lookup
from branchtally.sources.scratch import materialize

# Shrinkage strength: the number of pseudo-observations at the global estimates added to each product.
_PRIOR_SALES = 5


@dataclass(frozen=True)
class ProfitModel:
    """Per-product interest ``_share`` and ``_margin`` estimates, with global estimates as the fallback."""

    products: DataFrame
    share: float | None
    margin: float | None

    @classmethod
    def fit(cls, sales: DataFrame) -> "ProfitModel":
        """Fit by least squares with no intercept, in a single aggregation over sales with a known profit.

        Margins and rates above 100% in absolute value are treated as data entry errors and ignored.
        """
        margins = sales.selectExpr(
            "product",
            "IF(abs(profit) <= abs(amount), try_divide(profit, amount), NULL) AS margin",
            "IF(margin IS NOT NULL AND abs(rate) <= 1, rate, NULL) AS rate",
        )
        agg_exprs = (
            "count(margin) AS n",
            "coalesce(sum(margin), 0) AS margins",
            "count(rate) AS n_rated",
            "coalesce(sum(margin * rate), 0) AS moments",
            "coalesce(sum(rate * rate), 0) AS squares",
        )
        product_stats = materialize(
            margins.groupBy("product").agg(*map(F.expr, agg_exprs)), "profit-model"
        )
        share, margin, mean_squared_rate = product_stats.selectExpr(
            "try_divide(sum(moments), sum(squares))",
            "sum(margins) / greatest(sum(n), 1)",
            "try_divide(sum(squares), sum(n_rated))",
        ).first()
        prior = F.lit(mean_squared_rate) * _PRIOR_SALES
        product_estimates = product_stats.select(
            "product",
            F.try_divide(
                F.col("moments") + prior * F.lit(share), F.col("squares") + prior
            ).alias("_share"),
            (
                (F.col("margins") + F.lit(margin) * _PRIOR_SALES)
                / (F.col("n") + _PRIOR_SALES)
            ).alias("_margin"),
        )
        return cls(product_estimates, share, margin)

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_profit``, which is null only if the model was fitted on no sales."""
        rate_based_margin = F.col("rate") * F.coalesce("_share", F.lit(self.share))
        prediction = F.col("amount") * F.coalesce(
            rate_based_margin, "_margin", F.lit(self.margin)
        )
        return lookup(sales, self.products, "product").select(
            *sales.columns, prediction.alias("predicted_profit")
        )


def estimate_profits(sales: DataFrame) -> DataFrame:
    """Predict each sale's profit, holding out the latest quarter as ``test``. ``sales`` should be materialized."""
    quarter = F.expr("year(sale_date) * 4 + quarter(sale_date)")
    latest = sales.agg(F.max(quarter)).first()[0]
    split = (
        F.when(F.col("profit").isNull(), "missing")
        .when(quarter == F.lit(latest), "test")
        .otherwise("train")
    )
    examples = sales.withColumn("split", split)
    predictions = ProfitModel.fit(examples.filter("split = 'train'")).predict(examples)
    return predictions.select("line_no", "split", "profit", "predicted_profit")
