-- with: current_sales current_catalog enriched_rows sale_days
SELECT CAST(year(d.sale_day) AS INTEGER) AS year, CAST(month(d.sale_day) AS INTEGER) AS month,
       CAST(day(d.sale_day) AS INTEGER) AS day, count(*) AS rows,
       CAST(coalesce(sum(e.quantity), 0) AS BIGINT) AS units
FROM enriched_rows e JOIN sale_days d ON e.sale_id = d.sale_id AND e.loaded_at = d.loaded_at
GROUP BY 1, 2, 3
