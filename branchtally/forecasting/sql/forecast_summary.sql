-- uses: last_weeks
WITH figures AS (
    SELECT count(*)::INT AS n_weeks, max(week) + 1 AS next_week, (SELECT avg(profit) FROM last_weeks) AS moving_average,
        (
            SELECT 100 * avg(change)
            FROM (SELECT profit / nullif(lag(profit) OVER (ORDER BY week), 0) - 1 AS change FROM last_weeks)
        ) AS change_pct,
        if(count(*) > 1, regr_slope(profit, week), NULL) AS slope,
        if(count(*) > 1, regr_intercept(profit, week), NULL) AS intercept
    FROM trim_edge_weeks
)
SELECT *, intercept + slope * next_week AS trend_forecast, printf('$%.2fB', moving_average / 1e9) AS average_label,
    printf('%+.2f%%', change_pct) AS change_label, printf('$%.2fB', trend_forecast / 1e9) AS trend_label
FROM figures
