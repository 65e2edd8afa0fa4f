-- uses: shown_sales
SELECT is_strategic, if(is_strategic = 1, 'Estratégico', 'No estratégico') AS strategic_label, count(*) AS n_sales,
    count(*) / sum(count(*)) OVER () AS share
FROM shown_sales
WHERE is_strategic IN (0, 1)
GROUP BY is_strategic
