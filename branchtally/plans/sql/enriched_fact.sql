-- uses: star_join
SELECT *,
    if(product IN ('libre inversion', 'hipotecario', 'libranza', 'tarjeta credito'), 'Crédito', 'Inversión')
        AS product_type,
    CASE WHEN amount <= 0 THEN NULL
        WHEN amount <= (SELECT quantile_cont(amount, 0.25) FROM star_join) THEN 'Bajo'
        WHEN amount <= (SELECT quantile_cont(amount, 0.75) FROM star_join) THEN 'Medio'
        ELSE 'Alto' END AS amount_tier,
    CASE WHEN product IS NOT NULL THEN rate - favg(rate) OVER (PARTITION BY product) END AS rate_diff,
    year(sale_date)::INT AS year, month(sale_date)::INT AS month, quarter(sale_date)::INT AS quarter,
    week(sale_date)::INT AS week
FROM star_join
