-- uses: readings
WITH columns AS (
    SELECT 'raw_sales' AS table_name, count(*) AS n_rows, unnest(['id_cliente', 'fecha', 'producto', 'monto',
        'ganancia', 'rentabilidad_tasa', 'sucursal_venta']) AS column_name FROM raw_sales
    UNION ALL SELECT 'raw_customers', count(*), unnest(['id', 'nombre', 'segmento', 'cliente_estrategico', 'ciudad'])
        FROM raw_customers
    UNION ALL SELECT 'raw_cities', count(*), unnest(['id_ciudad', 'ciudad', 'departamento', 'region']) FROM raw_cities
    UNION ALL SELECT 'raw_branches', count(*), unnest(['id_sucursal', 'sucursal', 'ciudad', 'gerente'])
        FROM raw_branches
), cells AS (
    SELECT table_name, column_name, text FROM source_cells JOIN readings ON raw = old_value
    UNION ALL SELECT 'raw_sales', 'id_cliente', id_cliente::VARCHAR FROM raw_sales
    UNION ALL SELECT 'raw_sales', 'sucursal_venta', sucursal_venta::VARCHAR FROM raw_sales
    UNION ALL SELECT 'raw_customers', 'id', id::VARCHAR FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'ciudad', ciudad::VARCHAR FROM raw_customers
    UNION ALL SELECT 'raw_cities', 'id_ciudad', id_ciudad::VARCHAR FROM raw_cities
    UNION ALL SELECT 'raw_branches', 'id_sucursal', id_sucursal::VARCHAR FROM raw_branches
    UNION ALL SELECT 'raw_branches', 'ciudad', ciudad::VARCHAR FROM raw_branches
), counts AS (
    SELECT *, count(*) AS n FROM cells WHERE text IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, n_rows, (n_rows - coalesce(sum(n), 0))::BIGINT AS n_missing, count(text) AS n_distinct,
    max(length(text))::INT AS max_length, first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_count
FROM columns LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name, n_rows
