SELECT s.sale_id, s.product_id, s.quantity, d.sale_day, s.store_code, c.category, s.quantity * c.price AS value,
       s.quantity * c.price - s.quantity * (CASE WHEN isnan(s.cost) THEN NULL ELSE s.cost END) AS profit
FROM current_sales s JOIN current_catalog c ON s.product_id = c.id
JOIN sale_days d ON s.sale_id = d.sale_id AND s.loaded_at = d.loaded_at
WHERE s.quantity IS NOT NULL AND c.price IS NOT NULL AND NOT isnan(c.price)
