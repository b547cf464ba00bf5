-- with: current_sales current_catalog enriched_rows date_violations
SELECT 'fechas_validas' AS check_name, CAST(n AS BIGINT) AS violations, n = 0 AS passed
FROM date_violations
