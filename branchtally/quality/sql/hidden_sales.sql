-- uses: enriched_fact
SELECT year,
    CASE WHEN c.line_no IS NULL THEN 'unknown_customer' WHEN s.segment IS NULL THEN 'no_segment'
        WHEN region IS NULL THEN 'no_region' ELSE 'shown' END AS status,
    count(*) AS n_sales, sum(amount) AS amount, coalesce(sum(profit), 0) AS profit,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS sales_share
FROM enriched_fact s LEFT JOIN clean_customers c USING (customer_id)
GROUP BY year, status
