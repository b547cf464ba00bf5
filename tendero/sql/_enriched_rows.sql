SELECT s.sale_id, s.product_id, s.quantity, s.sale_date,
       CASE WHEN isnan(s.cost) THEN NULL ELSE s.cost END AS cost,
       s.store_code, s.source_file, s.loaded_at,
       st.current_stock, st.min_stock, st.warehouse, st.counted_at,
       c.title, c.category, c.price,
       s.quantity * c.price AS total_sale_value,
       s.quantity * c.price - (CASE WHEN isnan(s.cost) THEN NULL ELSE s.cost END) * s.quantity
           AS rentabilidad
FROM current_sales s
LEFT JOIN stock_utc st ON s.product_id = st.product_id
LEFT JOIN (SELECT id, title, category, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
           FROM current_catalog) c ON s.product_id = c.id
WHERE c.price IS NOT NULL AND s.quantity IS NOT NULL
