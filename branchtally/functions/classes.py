"""Business categories used to group sales in reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lending products; all other products are classified as investments.
CREDIT_PRODUCTS = ("libre inversion", "hipotecario", "libranza", "tarjeta credito")

# Category labels displayed in reports.
CREDIT, INVESTMENT = "Crédito", "Inversión"
LOW, MIDDLE, HIGH = "Bajo", "Medio", "Alto"
STRATEGIC = "Estratégico"
NOT_STRATEGIC = "No estratégico"


def product_type(
    product: Column, credit_products: Sequence[str] = CREDIT_PRODUCTS
) -> Column:
    """Classify exact matches in ``credit_products`` as credit and everything else, including null, as investment."""
    return F.when(product.isin(*credit_products), CREDIT).otherwise(INVESTMENT)


def amount_tier(amount: Column, q1: Column, q3: Column) -> Column:
    """Bucket positive amounts into tiers with inclusive upper bounds; zero and negative amounts return null."""
    return F.when(
        amount > 0, F.when(amount <= q1, LOW).when(amount <= q3, MIDDLE).otherwise(HIGH)
    )


def strategic_label(flag: Column) -> Column:
    """Map a strategic flag of 1 or 0 to its label; any other value returns null."""
    return F.when(flag == 1, STRATEGIC).when(flag == 0, NOT_STRATEGIC)
