-- uses: shown_sales
SELECT product_type, amount_tier, sum(amount) AS amount FROM shown_sales WHERE amount_tier IS NOT NULL GROUP BY ALL
