-- with: current_sales current_catalog sale_days
WITH valid AS (
  SELECT s.product_id, s.quantity, d.sale_day
  FROM current_sales s JOIN sale_days d ON s.sale_id = d.sale_id AND s.loaded_at = d.loaded_at
  WHERE s.quantity IS NOT NULL
    AND s.product_id IN (SELECT id FROM current_catalog WHERE price IS NOT NULL AND NOT isnan(price))),
recent AS (
  SELECT product_id, sum(quantity) AS units_window FROM valid
  WHERE sale_day > (SELECT max(sale_day) FROM valid) - 28 GROUP BY product_id),
on_hand AS (
  SELECT product_id, sum(current_stock) AS stock FROM (SELECT DISTINCT * FROM stock_utc)
  WHERE product_id IN (SELECT id FROM current_catalog) GROUP BY product_id)
SELECT o.product_id, CAST(o.stock AS BIGINT) AS stock,
       CAST(coalesce(r.units_window, 0) AS BIGINT) AS units_window,
       coalesce(r.units_window, 0) / 28.0 AS avg_daily_units,
       CASE WHEN coalesce(r.units_window, 0) > 0 THEN o.stock / (r.units_window / 28.0) END
         AS cover_days
FROM on_hand o LEFT JOIN recent r ON o.product_id = r.product_id
