-- uses: enriched_fact
SELECT dimension, option, (row_number() OVER (PARTITION BY dimension ORDER BY number, option))::INT AS position
FROM (
    SELECT 'year' AS dimension, year::VARCHAR AS option, year AS number FROM enriched_fact
    UNION SELECT 'region', region, 0 FROM enriched_fact
    UNION SELECT 'segment', segment, 0 FROM enriched_fact
    UNION SELECT 'product_type', product_type, 0 FROM enriched_fact
)
WHERE option IS NOT NULL
