-- uses: customer_versions
SELECT * EXCLUDE (update_no, changed_at)
FROM customer_versions
QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
