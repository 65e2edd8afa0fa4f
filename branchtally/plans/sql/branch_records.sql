-- uses: readings
SELECT line_no, id_sucursal AS branch_id, b.corrected AS branch, ciudad AS branch_city_id, m.corrected AS manager
FROM raw_branches
LEFT JOIN readings b ON b.raw = sucursal
LEFT JOIN readings m ON m.raw = gerente
