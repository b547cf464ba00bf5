-- with: sale_days
SELECT sale_id, loaded_at, product_id, reasons
FROM (
  SELECT r.sale_id, r.loaded_at, r.product_id,
         list_filter([
           CASE WHEN d.sale_day IS NULL AND d.txt IS NOT NULL AND d.txt <> '' THEN 'bad_date' END,
           CASE WHEN r.product_id IS NULL THEN 'null_product_id' END,
           CASE WHEN r.quantity IS NULL THEN 'null_quantity' END,
           CASE WHEN r.product_id IS NOT NULL
                 AND r.product_id NOT IN (SELECT id FROM products_utc) THEN 'unknown_product' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT ON (sale_id, loaded_at) * FROM sales_utc) r
  JOIN sale_days d ON r.sale_id = d.sale_id AND r.loaded_at = d.loaded_at)
WHERE len(reasons) > 0
