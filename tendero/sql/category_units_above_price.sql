-- with: current_sales current_catalog enriched_rows
SELECT category, CAST(sum(quantity) AS BIGINT) AS unidades
FROM enriched_rows WHERE price > 100 AND category IS NOT NULL
GROUP BY category
