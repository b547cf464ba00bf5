-- with: current_sales current_catalog
SELECT 'catalog' AS input, count(*) AS rows,
       ['product_id', 'title', 'category', 'price'] AS columns FROM current_catalog
UNION ALL SELECT 'sales', count(*),
       ['sale_id', 'product_id', 'quantity', 'sale_date', 'cost', 'store_code', 'source_file',
        'loaded_at'] FROM current_sales
UNION ALL SELECT 'inventory', count(*),
       ['product_id', 'current_stock', 'min_stock', 'warehouse', 'counted_at'] FROM stock_utc
