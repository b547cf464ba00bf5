-- with: current_sales current_catalog enriched_rows
SELECT 'categorias_existentes' AS check_name, CAST(n AS BIGINT) AS violations, n = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE category IS NULL OR category = '') AS n FROM enriched_rows)
