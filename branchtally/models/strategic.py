"""Strategic customer scoring, for customers whose flag is missing and defaults to 0 during cleaning."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.functions.parsing import to_number
from branchtally.functions.text import repair_text
from branchtally.operators.dedup import keep_first
from branchtally.operators.lookup import lookup
from branchtally.plans.cleaning import CUSTOMER_COLUMNS, build_cleaning_exprs
from branchtally.sources.scratch import materialize

_TEST_SPLIT_MODULUS = 5
# Hash segments into a fixed number of buckets so that misspellings cannot grow the model.
_SEGMENT_SLOTS = 256
_PURCHASE_FEATURES = {
    "buys": "double(count(n_sales) > 0)",
    "log_sales": "coalesce(ln(sum(n_sales)), 0)",
    "relative_size": "coalesce(try_divide(sum(sizes - n_sized * usual_size), sum(n_sized)), 0)",
}


def labelled_customers(raw_customers: DataFrame) -> DataFrame:
    """Return each customer's segment, ``label`` (the flag if exactly 0 or 1, else null) and deterministic ``split``."""
    columns = {
        **CUSTOMER_COLUMNS,
        "flag": ("cliente_estrategico", repair_text, to_number),
    }
    customers = keep_first(
        raw_customers.filter("id IS NOT NULL"), ["id"], "line_no"
    ).select(*build_cleaning_exprs(columns))
    labelled = customers.selectExpr(
        "customer_id", "segment", "IF(flag = 0 OR flag = 1, int(flag), NULL) AS label"
    )
    is_test = F.pmod(F.xxhash64("customer_id"), F.lit(_TEST_SPLIT_MODULUS)) == 0
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return labelled.withColumn("split", split)


def score_customers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Predict the probability that each customer is strategic, using logistic regression on the ``train`` split."""
    examples = _build_features(customers, sales)
    base_rate = examples.filter("split = 'train'").agg(F.avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        scored = examples.withColumn(
            "score", F.lit(0.5 if base_rate is None else base_rate)
        )
    else:
        hasher = FeatureHasher(
            inputCols=["segment"], outputCol="segment_slots", numFeatures=_SEGMENT_SLOTS
        )
        assembler = VectorAssembler(
            inputCols=[*_PURCHASE_FEATURES, "segment_slots"], outputCol="features"
        )
        vectors = assembler.transform(hasher.transform(examples))
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            vectors.filter("split = 'train'")
        )
        scored = model.transform(vectors).withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("customer_id", "label", "split", "score")


def _build_features(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Build one row of features per customer.

    Amounts are not comparable across products (e.g. mortgages and card purchases), so each sale's log amount
    is centred on its product's mean in the training split.
    """
    agg_exprs = (
        "count(*) AS n_sales",
        "count(ln(abs(amount))) AS n_sized",
        "sum(ln(abs(amount))) AS sizes",
    )
    sales_stats = sales.groupBy("customer_id", "product").agg(*map(F.expr, agg_exprs))
    purchases = materialize(
        customers.join(sales_stats, "customer_id", "left"), "purchases"
    )
    means = purchases.filter("split = 'train'").groupBy("product")
    means = materialize(
        means.agg(F.expr("try_divide(sum(sizes), sum(n_sized)) AS usual_size")),
        "usual-sizes",
    )
    enriched = lookup(purchases, means, "product", spread_by="customer_id")
    features = [F.expr(expr).alias(name) for name, expr in _PURCHASE_FEATURES.items()]
    return materialize(
        enriched.groupBy(*customers.columns).agg(*features), "customer-examples"
    )
