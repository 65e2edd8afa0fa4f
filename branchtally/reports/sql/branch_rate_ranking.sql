-- uses: shown_sales
SELECT *, (row_number() OVER (ORDER BY round(rate_pct, 9) NULLS LAST, branch))::INT AS position
FROM (
    SELECT branch, avg(rate) AS mean_rate, avg(rate) * 100 AS rate_pct
    FROM shown_sales WHERE branch IS NOT NULL GROUP BY ALL
)
