-- with: current_sales current_catalog enriched_rows
SELECT category, unidades_vendidas, ventas_totales, rentabilidad_total,
       CASE WHEN ventas_totales <> 0 THEN rentabilidad_total / ventas_totales * 100 END AS margin_pct,
       CASE WHEN sum(unidades_vendidas) OVER () <> 0
            THEN unidades_vendidas / sum(unidades_vendidas) OVER () * 100 END AS unit_share_pct
FROM (
  SELECT category, CAST(sum(quantity) AS BIGINT) AS unidades_vendidas,
         coalesce(sum(total_sale_value), 0) AS ventas_totales,
         coalesce(sum(rentabilidad), 0) AS rentabilidad_total
  FROM enriched_rows WHERE category IS NOT NULL GROUP BY category)
