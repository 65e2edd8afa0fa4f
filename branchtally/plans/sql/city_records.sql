-- uses: readings
SELECT line_no, id_ciudad AS city_id, c.corrected AS city, d.corrected AS department, r.corrected AS region
FROM raw_cities
LEFT JOIN readings c ON c.raw = ciudad
LEFT JOIN readings d ON d.raw = departamento
LEFT JOIN readings r ON r.raw = raw_cities.region
