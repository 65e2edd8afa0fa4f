-- uses: kept_weeks
WITH sold AS (
    SELECT branch_id, week_start, count(*) AS n, sum(profit) AS earned
    FROM clean_sales JOIN kept_weeks ON week_start = date_trunc('week', sale_date)::DATE
    WHERE branch_id IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT branch_id, week_start, coalesce(n, 0) AS n_sales, coalesce(earned, 0) AS profit
    FROM (
        SELECT branch_id, unnest((SELECT list(week_start) FROM kept_weeks)) AS week_start
        FROM (SELECT DISTINCT branch_id FROM sold)
    ) LEFT JOIN sold USING (branch_id, week_start)
)
SELECT *, avg(profit) OVER (PARTITION BY branch_id ORDER BY week_start ROWS 3 PRECEDING) AS moving_average,
    100 * (profit / nullif(lag(profit) OVER (PARTITION BY branch_id ORDER BY week_start), 0) - 1) AS change_pct
FROM filled
