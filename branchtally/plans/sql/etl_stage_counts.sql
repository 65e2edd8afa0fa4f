-- uses: enriched_fact
SELECT 'ingest' AS stage, 'sales' AS table_name, count(*) AS n_rows, NULL::INT AS n_columns FROM raw_sales
UNION ALL SELECT 'ingest', 'customers', count(*), NULL FROM raw_customers
UNION ALL SELECT 'ingest', 'cities', count(*), NULL FROM raw_cities
UNION ALL SELECT 'ingest', 'branches', count(*), NULL FROM raw_branches
UNION ALL SELECT 'clean', 'sales', count(*), NULL FROM clean_sales
UNION ALL SELECT 'clean', 'customers', count(*), NULL FROM clean_customers
UNION ALL SELECT 'clean', 'cities', count(*), NULL FROM clean_cities
UNION ALL SELECT 'clean', 'branches', count(*), NULL FROM clean_branches
UNION ALL SELECT 'join', 'fact', count(*), 16 FROM star_join
UNION ALL SELECT 'enrich', 'fact', count(*), 23 FROM enriched_fact
