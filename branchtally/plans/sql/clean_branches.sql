-- uses: branch_records
SELECT * FROM branch_records QUALIFY line_no = min(line_no) OVER (PARTITION BY branch_id)
