-- uses: enriched_fact, customer_upsert
WITH updates AS (
    FROM customer_versions
    WHERE update_no IS NOT NULL
    QUALIFY update_no = max(update_no) OVER (PARTITION BY customer_id, changed_at)
), dated AS (
    SELECT year, s.customer_id, amount, profit, if(update_no IS NULL, s.segment, u.segment) AS segment
    FROM enriched_fact s ASOF LEFT JOIN updates u ON s.customer_id = u.customer_id AND s.sale_date >= u.changed_at
)
SELECT year, d.segment, count(*) AS n_sales, sum(amount) AS amount, coalesce(sum(profit), 0) AS profit,
    count(*) FILTER (d.segment IS DISTINCT FROM c.segment) AS n_moved
FROM dated d LEFT JOIN customer_upsert c USING (customer_id)
GROUP BY ALL
