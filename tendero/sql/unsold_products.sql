-- with: current_sales current_catalog enriched_rows
SELECT id, title, category, price FROM current_catalog
WHERE id NOT IN (SELECT product_id FROM enriched_rows)
