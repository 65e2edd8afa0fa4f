-- uses: enriched_fact
WITH spellings AS (
    SELECT column_name, value, count(*) AS n_sales, coalesce(sum(profit), 0) AS profit,
        trim(regexp_replace(strip_accents(lower(value)), '[\s\pZ\x{85}]+', ' ', 'g'), ' ') AS folded,
        column_name = 'product' AND bool_and(product_type = 'Inversión')
            AND folded IN ('libre inversion', 'hipotecario', 'libranza', 'tarjeta credito') AS mistyped
    FROM enriched_fact UNPIVOT (value FOR column_name IN (product, segment, region, department, city, branch, manager))
    GROUP BY column_name, value
)
SELECT column_name, value, folded,
    first_value(value) OVER (PARTITION BY column_name, folded ORDER BY n_sales DESC, value) AS usual_value,
    mistyped, n_sales, profit
FROM spellings
QUALIFY mistyped OR count(*) OVER (PARTITION BY column_name, folded) > 1
