-- uses: kept_weeks
WITH sold AS (
    SELECT branch_id, product, x, coalesce(sum(profit), 0) AS earned
    FROM clean_sales JOIN kept_weeks ON week_start = date_trunc('week', sale_date)::DATE
    WHERE branch_id IS NOT NULL AND product IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT *, coalesce(earned, 0) AS profit,
        row_number() OVER (PARTITION BY branch_id, product ORDER BY x DESC) AS age,
        lag(coalesce(earned, 0)) OVER (PARTITION BY branch_id, product ORDER BY x) AS previous
    FROM (SELECT *, unnest((SELECT list(x) FROM kept_weeks)) AS x FROM (SELECT DISTINCT branch_id, product FROM sold))
    LEFT JOIN sold USING (branch_id, product, x)
)
SELECT branch_id, product, count(earned)::INT AS n_active_weeks,
    (SELECT max(week_start) + 7 FROM kept_weeks) AS next_week_start, avg(profit) FILTER (age <= 4) AS moving_average,
    100 * avg(profit / nullif(previous, 0) - 1) FILTER (age <= 3) AS change_pct,
    if(count(*) > 1, regr_slope(profit, x), NULL) AS slope,
    if(count(*) > 1, regr_intercept(profit, x) + regr_slope(profit, x) * (max(x) + 1), NULL) AS trend_forecast
FROM filled
GROUP BY branch_id, product
