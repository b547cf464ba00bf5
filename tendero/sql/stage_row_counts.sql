-- with: current_sales current_catalog enriched_rows
WITH per_product AS (SELECT product_id, title, category FROM enriched_rows)
SELECT 'sales_raw' AS stage, (SELECT count(*) FROM sales_utc) AS rows
UNION ALL SELECT 'sales', (SELECT count(*) FROM current_sales)
UNION ALL SELECT 'products_raw', (SELECT count(*) FROM products_utc)
UNION ALL SELECT 'products', (SELECT count(DISTINCT id) FROM products_utc)
UNION ALL SELECT 'inventory', (SELECT count(*) FROM stock_utc)
UNION ALL SELECT 'joined_inventory',
  (SELECT count(*) FROM current_sales s LEFT JOIN stock_utc st ON s.product_id = st.product_id)
UNION ALL SELECT 'joined_catalog',
  (SELECT count(*) FROM current_sales s LEFT JOIN stock_utc st ON s.product_id = st.product_id
   LEFT JOIN current_catalog c ON s.product_id = c.id)
UNION ALL SELECT 'dropped',
  (SELECT count(*) FROM current_sales s LEFT JOIN stock_utc st ON s.product_id = st.product_id
   LEFT JOIN current_catalog c ON s.product_id = c.id
   WHERE c.price IS NULL OR isnan(c.price) OR s.quantity IS NULL)
UNION ALL SELECT 'merged', (SELECT count(*) FROM enriched_rows)
UNION ALL SELECT 'stock_critico', (SELECT count(DISTINCT product_id) FROM enriched_rows
   WHERE current_stock IS NOT NULL AND min_stock IS NOT NULL AND current_stock < min_stock)
UNION ALL SELECT 'top_productos', (SELECT count(*) FROM (SELECT DISTINCT product_id, title
   FROM per_product WHERE product_id IS NOT NULL AND title IS NOT NULL))
UNION ALL SELECT 'ventas_categoria', (SELECT count(DISTINCT category) FROM per_product)
