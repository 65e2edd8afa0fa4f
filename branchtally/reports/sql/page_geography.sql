-- uses: selected_sales
SELECT filter_id, panel, label, '' AS sublabel, 'profit' AS measure, coalesce(sum(profit), 0) AS value
FROM selected_sales UNPIVOT (label FOR panel IN (region, department, city)) GROUP BY filter_id, panel, label
UNION ALL
SELECT filter_id, 'region_segment', region, segment, 'profit', coalesce(sum(profit), 0)
FROM selected_sales GROUP BY filter_id, region, segment
