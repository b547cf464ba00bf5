-- with: current_sales current_catalog enriched_rows
SELECT product_id, title, category, current_stock, min_stock, min_stock - current_stock AS deficit
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY min_stock - current_stock DESC, current_stock) AS rn
  FROM enriched_rows
  WHERE current_stock IS NOT NULL AND min_stock IS NOT NULL AND current_stock < min_stock)
WHERE rn = 1
