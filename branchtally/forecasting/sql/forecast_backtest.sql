-- uses: branch_weekly_series
WITH forecasts AS (
    SELECT branch_id, profit, lag(moving_average) OVER (PARTITION BY branch_id ORDER BY x) AS moving_average,
        regr_intercept(profit, x) OVER earlier + regr_slope(profit, x) OVER earlier * x AS trend
    FROM branch_weekly_series JOIN kept_weeks USING (week_start)
    WINDOW earlier AS (PARTITION BY branch_id ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 4
)
SELECT branch_id, method, count(*)::INT AS n_forecasts, avg(abs(forecast - profit)) AS mae,
    sqrt(avg((forecast - profit) ** 2)) AS rmse, avg(forecast - profit) AS bias
FROM forecasts UNPIVOT (forecast FOR method IN (moving_average, trend))
GROUP BY ALL
