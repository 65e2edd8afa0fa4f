-- uses: filter_options, kpi_cards, amount_quartiles, monthly_trend, product_ranking, segment_ranking
-- uses: geography_ranking, top_sales, branch_scorecard, branch_rate_ranking, forecast_summary, page_forecast
SELECT 'filter_options' AS report, count(*) AS n_rows, 3 AS n_columns, NULL::DOUBLE AS total_profit FROM filter_options
UNION ALL SELECT 'kpi_cards', count(*), 8, coalesce(sum(profit), 0) FROM kpi_cards
UNION ALL SELECT 'amount_quartiles', count(*), 6, NULL FROM amount_quartiles
UNION ALL SELECT 'monthly_trend', count(*), 6, coalesce(sum(profit), 0) FROM monthly_trend
UNION ALL SELECT 'product_ranking', count(*), 6, coalesce(sum(profit), 0) FROM product_ranking
UNION ALL SELECT 'segment_ranking', count(*), 5, coalesce(sum(profit), 0) FROM segment_ranking
UNION ALL SELECT 'geography_ranking', count(*), 4, coalesce(sum(profit), 0) FROM geography_ranking
UNION ALL SELECT 'top_sales', count(*), 9, coalesce(sum(profit), 0) FROM top_sales
UNION ALL SELECT 'branch_scorecard', count(*), 8, coalesce(sum(profit), 0) FROM branch_scorecard
UNION ALL SELECT 'branch_rate_ranking', count(*), 4, NULL FROM branch_rate_ranking
UNION ALL SELECT 'forecast_summary', count(*), 10, NULL FROM forecast_summary
UNION ALL SELECT 'page_forecast', count(*), 7, coalesce(sum(profit), 0) FROM page_forecast
