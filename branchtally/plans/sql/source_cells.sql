SELECT 'raw_sales' AS table_name, line_no, column_name, old_value
FROM raw_sales UNPIVOT (old_value FOR column_name IN (fecha, producto, monto, ganancia, rentabilidad_tasa))
UNION ALL
SELECT 'raw_customers', line_no, column_name, old_value
FROM raw_customers UNPIVOT (old_value FOR column_name IN (nombre, segmento, cliente_estrategico))
UNION ALL
SELECT 'raw_cities', line_no, column_name, old_value
FROM raw_cities UNPIVOT (old_value FOR column_name IN (ciudad, departamento, region))
UNION ALL
SELECT 'raw_branches', line_no, column_name, old_value
FROM raw_branches UNPIVOT (old_value FOR column_name IN (sucursal, gerente))
