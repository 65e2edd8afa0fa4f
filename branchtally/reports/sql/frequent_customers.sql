-- uses: clean_sales
SELECT branch_id, customer_id, count(*) AS approx_sales,
    (sum(count(*)) OVER (PARTITION BY branch_id))::BIGINT AS branch_sales
FROM clean_sales
WHERE branch_id IS NOT NULL
GROUP BY branch_id, customer_id
QUALIFY approx_sales * 50 >= branch_sales
