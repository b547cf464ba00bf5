SELECT 'products' AS snapshot, CAST(count(*) AS BIGINT) AS rows, 8 AS columns FROM products_utc
UNION ALL SELECT 'sales', count(*), 9 FROM sales_utc
UNION ALL SELECT 'inventory', count(*), 6 FROM stock_utc
