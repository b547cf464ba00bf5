-- with: current_sales current_catalog enriched_rows
SELECT 'precio_mayor_que_costo' AS check_name, CAST(n AS BIGINT) AS violations, n = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE cost IS NULL OR NOT coalesce(price > cost, false)) AS n
      FROM enriched_rows)
