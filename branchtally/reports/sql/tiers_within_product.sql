-- uses: enriched_fact
SELECT product, CASE WHEN amount <= q1 THEN 'Bajo' WHEN amount <= q3 THEN 'Medio' ELSE 'Alto' END AS product_tier,
    amount_tier, q1, q3, count(*) AS n_sales, sum(amount) AS amount
FROM enriched_fact
JOIN (
    SELECT product, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM clean_sales GROUP BY ALL
) USING (product)
WHERE amount > 0
GROUP BY ALL
