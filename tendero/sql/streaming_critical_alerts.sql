-- with: current_sales current_catalog enriched_rows
SELECT c.product_id, c.title, c.category, c.current_stock, c.min_stock,
       c.min_stock - c.current_stock AS deficit, f.first_loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY min_stock - current_stock DESC, current_stock) AS rn
  FROM enriched_rows
  WHERE current_stock IS NOT NULL AND min_stock IS NOT NULL AND current_stock < min_stock) c
JOIN (SELECT s.product_id AS fid, min(s.loaded_at) AS first_loaded_at
      FROM sales_utc s JOIN current_catalog p ON s.product_id = p.id
      WHERE s.quantity IS NOT NULL AND p.price IS NOT NULL AND NOT isnan(p.price) GROUP BY 1) f ON c.product_id = f.fid
WHERE c.rn = 1
