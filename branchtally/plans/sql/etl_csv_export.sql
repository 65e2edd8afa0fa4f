-- uses: etl_database_load
SELECT table_name, header, max(n_rows) AS n_rows, sum(n_filled)::BIGINT AS n_filled, sum(n_chars)::BIGINT AS n_chars,
    true AS has_bom
FROM etl_database_load JOIN delivered_columns USING (table_name)
GROUP BY table_name, header
