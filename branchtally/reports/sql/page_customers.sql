-- uses: selected_sales
SELECT filter_id, 'segment' AS panel, segment AS label, '' AS sublabel, unnest(['profit', 'rate_diff_pct']) AS measure,
    unnest([coalesce(sum(profit), 0), avg(rate_diff) * 100]) AS value
FROM selected_sales GROUP BY filter_id, segment
UNION ALL
SELECT filter_id, panel, label, '', unnest(['n_sales', 'share']), unnest([n, n / whole])
FROM (
    SELECT filter_id, panel, label, count(*) AS n, sum(count(*)) OVER (PARTITION BY filter_id, panel) AS whole
    FROM (
        SELECT filter_id, 'tier' AS panel, amount_tier AS label FROM selected_sales
        UNION ALL
        SELECT filter_id, 'strategic', CASE is_strategic WHEN 1 THEN 'Estratégico' WHEN 0 THEN 'No estratégico' END
        FROM selected_sales
    )
    WHERE label IS NOT NULL GROUP BY filter_id, panel, label
)
UNION ALL
SELECT filter_id, 'top_sales', place::VARCHAR, line_no::VARCHAR, 'profit', profit
FROM (
    SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY profit DESC NULLS LAST, line_no) AS place
    FROM selected_sales
)
WHERE place <= 10
