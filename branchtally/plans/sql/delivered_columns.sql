SELECT * FROM (VALUES
    ('hechos_ventas', 'line_no,customer_id,sale_date,product,amount,profit,rate,branch_id,customer_name,segment,'
        || 'is_strategic,city_id,city,department,region,branch,manager,product_type,amount_tier,rate_diff,'
        || 'year,month,quarter,week'),
    ('dim_clientes', 'line_no,customer_id,customer_name,segment,is_strategic,city_id'),
    ('dim_ciudades', 'line_no,city_id,city,department,region'),
    ('dim_sucursales', 'line_no,branch_id,branch,branch_city_id,manager')
) headers (table_name, header)
