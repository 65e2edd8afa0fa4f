-- uses: forecast_summary
SELECT *, (SELECT intercept FROM forecast_summary) + (SELECT slope FROM forecast_summary) * week AS trend
FROM (
    SELECT week, 'Histórico' AS kind, n_sales, profit, amount, in_base FROM trim_edge_weeks
    UNION ALL
    SELECT next_week, 'Proyección (MA)', NULL, moving_average, NULL, false FROM forecast_summary WHERE n_weeks > 0
)
