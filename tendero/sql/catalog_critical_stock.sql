-- with: current_sales current_catalog enriched_rows
SELECT q.product_id, q.warehouse, q.current_stock, q.min_stock, q.deficit,
       q.product_id IN (SELECT product_id FROM enriched_rows
                        WHERE current_stock IS NOT NULL AND min_stock IS NOT NULL
                          AND current_stock < min_stock) AS in_sales_list
FROM (
  SELECT product_id, warehouse, current_stock, min_stock, min_stock - current_stock AS deficit,
         row_number() OVER (PARTITION BY product_id
                            ORDER BY min_stock - current_stock DESC, current_stock, warehouse) AS rn
  FROM stock_utc
  WHERE product_id IN (SELECT id FROM products_utc)
    AND current_stock IS NOT NULL AND min_stock IS NOT NULL AND current_stock < min_stock) q
WHERE q.rn = 1
