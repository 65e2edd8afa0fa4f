-- uses: enriched_fact
SELECT line_no, customer_id, branch_id, product, rate, rate_diff, rate_diff / spread AS z_score
FROM enriched_fact
JOIN (SELECT product, stddev_samp(rate) AS spread FROM clean_sales GROUP BY ALL HAVING count(DISTINCT rate) > 1)
    USING (product)
WHERE abs(rate_diff / spread) > 3
