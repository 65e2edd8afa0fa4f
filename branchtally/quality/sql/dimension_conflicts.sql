-- uses: customer_versions, city_records, branch_records
WITH records AS (
    SELECT 'raw_customers' AS table_name, line_no, customer_id AS key_value,
        ['city_id', 'customer_name', 'is_strategic', 'segment'] AS names,
        [city_id::VARCHAR, customer_name, is_strategic::VARCHAR, segment] AS cells
    FROM customer_versions WHERE line_no IS NOT NULL
    UNION ALL
    SELECT 'raw_cities', line_no, city_id, ['city', 'department', 'region'], [city, department, region]
    FROM city_records
    UNION ALL
    SELECT 'raw_branches', line_no, branch_id, ['branch', 'branch_city_id', 'manager'],
        [branch, branch_city_id::VARCHAR, manager]
    FROM branch_records
), repeated AS (
    SELECT table_name, key_value, names, min(line_no) AS kept_line_no, count(*) AS n_rows,
        list(DISTINCT [coalesce(cell, '') FOR cell IN cells]) AS versions
    FROM records GROUP BY ALL HAVING count(*) > 1
)
SELECT table_name, kept_line_no, key_value, n_rows, len(versions) AS n_versions,
    coalesce(array_to_string([names[i] FOR i IN range(1, len(names) + 1)
        IF list_unique([version[i] FOR version IN versions]) > 1], ','), '') AS differing
FROM repeated
