-- uses: clean_customers
WITH final AS (
    FROM customer_versions
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_no DESC, line_no) = 1
)
SELECT customer_id, f.customer_name, f.segment, f.is_strategic, f.city_id, update_no,
    CASE WHEN s.line_no IS NULL THEN 'inserted'
        WHEN f.customer_name IS DISTINCT FROM s.customer_name OR f.segment IS DISTINCT FROM s.segment
            OR f.is_strategic <> s.is_strategic OR f.city_id IS DISTINCT FROM s.city_id THEN 'updated'
        ELSE 'unchanged' END AS action
FROM final f LEFT JOIN clean_customers s USING (customer_id)
