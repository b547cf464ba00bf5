-- with: current_sales current_catalog
SELECT s.sale_id, s.product_id, st.warehouse,
       CASE WHEN c.id IS NULL THEN 'unknown_product'
            WHEN c.price IS NULL OR isnan(c.price) THEN 'null_price'
            ELSE 'null_quantity' END AS reason
FROM current_sales s
LEFT JOIN stock_utc st ON s.product_id = st.product_id
LEFT JOIN current_catalog c ON s.product_id = c.id
WHERE c.price IS NULL OR isnan(c.price) OR s.quantity IS NULL
