-- uses: page_executive_summary, page_products, page_customers, page_geography, page_branches, page_forecast
SELECT 'page_executive_summary' AS page, * FROM page_executive_summary
UNION ALL SELECT 'page_products', * FROM page_products
UNION ALL SELECT 'page_customers', * FROM page_customers
UNION ALL SELECT 'page_geography', * FROM page_geography
UNION ALL SELECT 'page_branches', * FROM page_branches
UNION ALL
SELECT 'page_forecast', NULL, 'week', week::VARCHAR, kind, unnest(['n_sales', 'profit', 'amount', 'trend', 'in_base']),
    unnest([n_sales, profit, amount, trend, in_base::DOUBLE])
FROM page_forecast
UNION ALL
SELECT 'page_forecast', NULL, 'cards', '', '', unnest(['moving_average', 'change_pct', 'trend_forecast']),
    unnest([moving_average, change_pct, trend_forecast])
FROM forecast_summary
