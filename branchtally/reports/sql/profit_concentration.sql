-- uses: shown_sales
WITH placed AS (
    SELECT *, ceil(100 * row_number() OVER (ORDER BY earned DESC, customer_id) / count(*) OVER ())::INT AS percentile
    FROM (SELECT customer_id, is_strategic, coalesce(sum(profit), 0) AS earned FROM shown_sales GROUP BY ALL)
)
SELECT percentile, count(*) AS n_customers, count(*) FILTER (is_strategic = 1) AS n_strategic, sum(earned) AS profit,
    min(earned) AS min_profit,
    sum(sum(earned)) OVER (ORDER BY percentile) / nullif(sum(sum(earned)) OVER (), 0) AS cumulative_share
FROM placed
GROUP BY percentile
