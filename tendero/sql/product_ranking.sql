-- with: current_sales current_catalog enriched_rows
SELECT product_id, title, CAST(sum(quantity) AS BIGINT) AS total_vendido
FROM enriched_rows
WHERE product_id IS NOT NULL AND title IS NOT NULL
GROUP BY product_id, title
ORDER BY total_vendido DESC, product_id, title
