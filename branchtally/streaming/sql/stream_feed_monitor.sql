-- uses: sales_records
SELECT received_at::DATE AS received_day, count(*) AS n_rows, count(*) - count(customer_id) AS n_no_customer,
    count(*) - count(sale_date) AS n_bad_date, count(*) - count(amount) AS n_bad_amount,
    count(*) FILTER (customer_id IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL) AS n_usable,
    count(*) FILTER (received_at::DATE - sale_date::DATE > 7) AS n_late,
    max(received_at::DATE - sale_date::DATE)::INT AS max_delay_days
FROM sales_records
GROUP BY ALL
