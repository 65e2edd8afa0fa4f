-- uses: shown_sales
SELECT *, format('${:,}', trunc(q1)::BIGINT) AS q1_label, format('${:,}', trunc(q3)::BIGINT) AS q3_label
FROM (
    SELECT 'all' AS scope, count(*) AS n_sales, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
    FROM enriched_fact
    UNION ALL
    SELECT 'shown', count(*), quantile_cont(amount, 0.25), quantile_cont(amount, 0.75) FROM shown_sales
)
