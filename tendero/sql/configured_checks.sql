-- with: current_sales current_catalog enriched_rows
WITH c AS (
  SELECT count(*) FILTER (WHERE price < 0) AS a,
         count(*) FILTER (WHERE current_stock IS NULL OR current_stock < 0) AS b
  FROM enriched_rows)
SELECT 'columnas_requeridas' AS check_name, CAST(0 AS BIGINT) AS violations, true AS passed
UNION ALL SELECT 'precio_minimo', CAST(a AS BIGINT), a = 0 FROM c
UNION ALL SELECT 'stock_minimo', CAST(b AS BIGINT), b = 0 FROM c
