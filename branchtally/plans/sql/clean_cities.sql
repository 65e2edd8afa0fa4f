-- uses: city_records
SELECT * FROM city_records QUALIFY line_no = min(line_no) OVER (PARTITION BY city_id)
