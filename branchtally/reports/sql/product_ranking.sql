-- uses: shown_sales
SELECT *, (row_number() OVER (ORDER BY profit, product))::INT AS profit_position,
    (row_number() OVER (ORDER BY round(rate_pct, 9) NULLS LAST, product))::INT AS rate_position
FROM (
    SELECT product, product_type, coalesce(sum(profit), 0) AS profit, avg(rate) * 100 AS rate_pct
    FROM shown_sales WHERE product IS NOT NULL GROUP BY ALL
)
