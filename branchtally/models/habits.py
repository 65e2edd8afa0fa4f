"""Customer clustering by purchase behavior."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.functions.classes import CREDIT, product_type
from branchtally.models.kmeans import with_clusters
from branchtally.sources.scratch import materialize

BEHAVIOR_FEATURES = ("log_sales", "log_amount", "credit_share")


def purchase_behavior_features(sales: DataFrame) -> DataFrame:
    """Compute each buyer's log sales count, log mean absolute amount and share of credit sales."""
    return sales.groupBy("customer_id").agg(
        F.log(F.count("*")).alias("log_sales"),
        F.log1p(F.avg(F.abs("amount"))).alias("log_amount"),
        F.avg((product_type(F.col("product")) == CREDIT).cast("int")).alias(
            "credit_share"
        ),
    )


def customer_clusters(sales: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """Return each buyer's behavior features, cluster and declared segment. The segment is not used for clustering."""
    buyers = (
        purchase_behavior_features(sales)
        .join(customers, "customer_id", "left")
        .select("customer_id", "segment", *BEHAVIOR_FEATURES)
    )
    return with_clusters(materialize(buyers, "buyers"), BEHAVIOR_FEATURES, k)
