-- with: current_sales sale_days
WITH f AS (SELECT DISTINCT ON (id, fetched_at) id, fetched_at, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
           FROM products_utc),
c AS (SELECT id, fetched_at, CAST(fetched_at AS DATE) AS d, price, lag(price) OVER (PARTITION BY id ORDER BY fetched_at) AS old FROM f),
s AS (SELECT c.product_id, c.quantity, d.sale_day FROM current_sales c
      JOIN sale_days d ON c.sale_id = d.sale_id AND c.loaded_at = d.loaded_at
      WHERE c.quantity IS NOT NULL AND d.sale_day IS NOT NULL),
e AS (SELECT c.id, c.fetched_at, any_value(c.d) AS d, any_value((price - old) / old * 100) AS change_pct,
             CAST(coalesce(sum(quantity) FILTER (sale_day < c.d AND sale_day >= c.d - 28), 0) AS BIGINT) AS units_before,
             CAST(coalesce(sum(quantity) FILTER (sale_day >= c.d AND sale_day < c.d + 28), 0) AS BIGINT) AS units_after
      FROM c LEFT JOIN s ON c.id = s.product_id WHERE price <> old AND old <> 0 GROUP BY 1, 2)
SELECT id, fetched_at, change_pct, units_before, units_after,
       CASE WHEN units_before > 0 THEN (units_after - units_before) * 100.0 / units_before END AS units_change_pct,
       d - 28 >= (SELECT min(sale_day) FROM s) AND d + 27 <= (SELECT max(sale_day) FROM s) AS complete
FROM e
