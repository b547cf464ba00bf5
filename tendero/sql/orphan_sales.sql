-- with: current_sales
SELECT product_id, count(*) AS sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM current_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products_utc)
GROUP BY product_id
