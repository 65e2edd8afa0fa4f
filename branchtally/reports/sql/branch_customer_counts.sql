-- uses: shown_sales
SELECT branch_id, year, count(*) AS n_sales, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT customer_id) FILTER (is_strategic = 1) AS n_strategic,
    count(DISTINCT customer_id) FILTER (year = first_year) AS n_new,
    count(DISTINCT customer_id) FILTER (n_branches = 1) AS n_exclusive
FROM (
    SELECT *, min(year) OVER (PARTITION BY customer_id, branch_id) AS first_year,
        count(DISTINCT branch_id) OVER (PARTITION BY customer_id, year) AS n_branches
    FROM shown_sales WHERE branch_id IS NOT NULL
)
GROUP BY ALL
