-- uses: clean_sales
SELECT week_start, (week_start - min(week_start) OVER ()) / 7 AS x
FROM (
    SELECT * FROM (SELECT DISTINCT date_trunc('week', sale_date)::DATE AS week_start FROM clean_sales)
    QUALIFY week_start > min(week_start) OVER () AND week_start < max(week_start) OVER ()
)
