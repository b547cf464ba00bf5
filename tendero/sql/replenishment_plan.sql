WITH s AS (SELECT DISTINCT ON (product_id, warehouse) product_id, warehouse, min_stock - current_stock AS gap FROM stock_utc
           WHERE min_stock IS NOT NULL AND current_stock IS NOT NULL),
needed AS (SELECT product_id, warehouse, row_number() OVER (PARTITION BY product_id ORDER BY warehouse) AS n
           FROM (SELECT product_id, warehouse, unnest(range(gap)) FROM s WHERE gap > 0)),
spare AS (SELECT product_id, warehouse, row_number() OVER (PARTITION BY product_id ORDER BY warehouse) AS n
          FROM (SELECT product_id, warehouse, unnest(range(-gap)) FROM s WHERE gap < 0))
SELECT d.product_id, d.warehouse AS to_warehouse, f.warehouse AS from_warehouse, count(*) AS units
FROM needed d LEFT JOIN spare f ON d.product_id = f.product_id AND d.n = f.n GROUP BY 1, 2, 3
