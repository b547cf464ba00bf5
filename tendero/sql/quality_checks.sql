-- with: current_sales current_catalog enriched_rows
WITH c AS (
  SELECT count(*) FILTER (WHERE price < 0) AS a,
         count(*) FILTER (WHERE current_stock IS NULL OR current_stock < 0) AS b,
         count(*) FILTER (WHERE category IS NULL) AS c
  FROM enriched_rows)
SELECT 'precios_no_negativos' AS check_name, CAST(a AS BIGINT) AS violations, a = 0 AS passed FROM c
UNION ALL SELECT 'stock_valido', CAST(b AS BIGINT), b = 0 FROM c
UNION ALL SELECT 'categorias_no_nulas', CAST(c AS BIGINT), c = 0 FROM c
UNION ALL SELECT 'todos', CAST((a > 0)::INT + (b > 0)::INT + (c > 0)::INT AS BIGINT),
                 (a > 0)::INT + (b > 0)::INT + (c > 0)::INT = 0 FROM c
