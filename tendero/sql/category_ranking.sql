-- with: current_sales current_catalog enriched_rows
SELECT category, CAST(sum(quantity) AS BIGINT) AS unidades_vendidas,
       coalesce(sum(total_sale_value), 0) AS ventas_totales,
       coalesce(sum(rentabilidad), 0) AS rentabilidad_total
FROM enriched_rows
WHERE category IS NOT NULL
GROUP BY category
ORDER BY unidades_vendidas DESC, category
