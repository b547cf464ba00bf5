-- with: current_sales current_catalog enriched_rows sale_days
SELECT d.sale_day, e.category, CAST(sum(e.quantity) AS BIGINT) AS units,
       coalesce(sum(e.total_sale_value), 0) AS revenue, coalesce(sum(e.rentabilidad), 0) AS profit
FROM enriched_rows e JOIN sale_days d ON e.sale_id = d.sale_id AND e.loaded_at = d.loaded_at
WHERE e.category IS NOT NULL
GROUP BY d.sale_day, e.category
