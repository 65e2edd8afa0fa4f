-- uses: shown_sales
WITH sales AS (
    SELECT customer_id, segment, profit, date_trunc('quarter', sale_date)::DATE AS period,
        min(period) OVER (PARTITION BY customer_id) AS cohort_start, max(period) OVER () AS latest
    FROM shown_sales
), cohorts AS (
    SELECT segment, cohort_start, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('quarter', cohort_start, max(latest))))::INT AS quarters_since
    FROM sales GROUP BY segment, cohort_start
), activity AS (
    SELECT segment, cohort_start, date_diff('quarter', cohort_start, period) AS quarters_since,
        count(DISTINCT customer_id) AS active, sum(profit) AS earned
    FROM sales GROUP BY ALL
)
SELECT segment, cohort_start, cohorts.quarters_since, cohort_size, coalesce(active, 0) AS n_active,
    n_active / cohort_size AS retention, coalesce(earned, 0) AS profit,
    sum(profit) OVER (PARTITION BY segment, cohort_start ORDER BY quarters_since) / cohort_size AS profit_per_customer
FROM cohorts LEFT JOIN activity USING (segment, cohort_start, quarters_since)
