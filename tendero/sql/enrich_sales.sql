-- with: current_sales current_catalog enriched_rows
SELECT e.*, CAST(t.units AS BIGINT) AS ventas_totales_categoria
FROM enriched_rows e
LEFT JOIN (SELECT category AS cat, sum(quantity) AS units FROM enriched_rows
           WHERE category IS NOT NULL GROUP BY category) t ON e.category = t.cat
