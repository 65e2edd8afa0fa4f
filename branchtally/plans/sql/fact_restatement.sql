-- uses: star_join, customer_upsert
SELECT s.line_no, customer_id, profit, s.segment AS old_segment, c.segment AS new_segment,
    s.is_strategic AS old_is_strategic, c.is_strategic AS new_is_strategic, s.city_id AS old_city_id,
    c.city_id AS new_city_id, s.region AS old_region, h.region AS new_region
FROM star_join s
JOIN customer_upsert c USING (customer_id)
LEFT JOIN clean_cities h ON h.city_id IS NOT DISTINCT FROM c.city_id
WHERE s.segment IS DISTINCT FROM c.segment OR s.is_strategic IS DISTINCT FROM c.is_strategic
    OR s.city_id IS DISTINCT FROM c.city_id
