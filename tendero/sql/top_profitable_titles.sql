-- with: current_sales current_catalog enriched_rows
SELECT title, coalesce(sum(rentabilidad), 0) AS rentabilidad
FROM enriched_rows WHERE title IS NOT NULL
GROUP BY title
ORDER BY rentabilidad DESC, title
LIMIT 5
