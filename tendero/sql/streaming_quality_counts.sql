-- with: current_sales current_catalog enriched_rows date_violations
WITH c AS (
  SELECT count(*) FILTER (WHERE price < 0) AS a,
         count(*) FILTER (WHERE current_stock IS NULL OR current_stock < 0) AS b,
         count(*) FILTER (WHERE category IS NULL) AS c,
         count(*) FILTER (WHERE category IS NULL OR category = '') AS d,
         (SELECT n FROM date_violations) AS e,
         count(*) FILTER (WHERE cost IS NULL OR NOT coalesce(price > cost, false)) AS f
  FROM enriched_rows)
SELECT 'precios_no_negativos' AS check_name, CAST(a AS BIGINT) AS violations, a = 0 AS passed FROM c
UNION ALL SELECT 'stock_valido', CAST(b AS BIGINT), b = 0 FROM c
UNION ALL SELECT 'categorias_no_nulas', CAST(c AS BIGINT), c = 0 FROM c
UNION ALL SELECT 'categorias_existentes', CAST(d AS BIGINT), d = 0 FROM c
UNION ALL SELECT 'fechas_validas', CAST(e AS BIGINT), e = 0 FROM c
UNION ALL SELECT 'precio_mayor_que_costo', CAST(f AS BIGINT), f = 0 FROM c
