-- with: current_sales current_catalog enriched_rows
SELECT CAST(count(*) AS BIGINT) AS registros,
       CAST(count(DISTINCT product_id) AS BIGINT) AS productos,
       CAST(count(DISTINCT category) AS BIGINT) AS categorias,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS unidades,
       CAST(coalesce(sum(total_sale_value), 0) AS DOUBLE) AS ventas,
       CAST(coalesce(sum(rentabilidad), 0) AS DOUBLE) AS rentabilidad,
       CASE WHEN coalesce(sum(rentabilidad), 0) > 0 AND coalesce(sum(total_sale_value), 0) <> 0
            THEN sum(rentabilidad) / sum(total_sale_value) * 100 END AS margen
FROM enriched_rows
