-- with: current_sales current_catalog enriched_rows
SELECT category, CAST(sum(quantity) AS BIGINT) AS unidades
FROM enriched_rows WHERE category IS NOT NULL
GROUP BY category ORDER BY unidades DESC, category
