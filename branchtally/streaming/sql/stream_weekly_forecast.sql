-- uses: enriched_fact
WITH weeks AS (
    SELECT product_type, date_trunc('week', sale_date)::DATE AS week_start, count(*) AS n_sales, sum(amount) AS amount,
        coalesce(sum(profit), 0) AS profit
    FROM enriched_fact GROUP BY ALL
), marked AS (
    SELECT *, week_start > min(week_start) OVER kind AND week_start < max(week_start) OVER kind AS is_complete
    FROM weeks WINDOW kind AS (PARTITION BY product_type)
)
SELECT *, CASE WHEN is_complete
    THEN avg(profit) OVER (PARTITION BY product_type, is_complete ORDER BY week_start ROWS 3 PRECEDING)
    END AS next_forecast
FROM marked
