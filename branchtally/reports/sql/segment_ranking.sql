-- uses: shown_sales
SELECT *, (row_number() OVER (ORDER BY profit DESC, segment))::INT AS profit_position,
    (row_number() OVER (ORDER BY round(rate_diff_pct, 9) DESC NULLS LAST, segment))::INT AS diff_position
FROM (
    SELECT segment, coalesce(sum(profit), 0) AS profit, avg(rate_diff) * 100 AS rate_diff_pct
    FROM shown_sales GROUP BY ALL
)
