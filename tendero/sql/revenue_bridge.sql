-- with: current_sales sale_days current_catalog
WITH fetches AS (
  SELECT DISTINCT id, fetched_at, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM products_utc),
sales AS (
  SELECT s.sale_id, s.product_id, d.sale_day, s.quantity
  FROM current_sales s JOIN sale_days d ON s.sale_id = d.sale_id AND s.loaded_at = d.loaded_at
  WHERE s.product_id IS NOT NULL AND s.quantity IS NOT NULL AND d.sale_day IS NOT NULL),
at_sale AS (
  SELECT sale_id, price_at_sale FROM (
    SELECT s.sale_id, f.price AS price_at_sale,
           row_number() OVER (PARTITION BY s.sale_id ORDER BY f.fetched_at DESC) AS rn
    FROM sales s JOIN fetches f ON f.id = s.product_id
     AND epoch_us(f.fetched_at) < (CAST(s.sale_day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000)
  WHERE rn = 1),
m AS (SELECT s.product_id, CAST(date_trunc('month', s.sale_day) AS DATE) AS month, sum(s.quantity) AS u,
             sum(s.quantity * a.price_at_sale) AS r
      FROM sales s JOIN at_sale a ON s.sale_id = a.sale_id WHERE a.price_at_sale IS NOT NULL GROUP BY 1, 2),
p AS (SELECT product_id, month FROM m UNION SELECT product_id, CAST(month + INTERVAL 1 MONTH AS DATE) FROM m
      WHERE month < (SELECT max(month) FROM m)),
c AS (SELECT p.month, k.category, coalesce(b.u, 0) AS u0, coalesce(b.r, 0) AS r0, coalesce(n.u, 0) AS u1, coalesce(n.r, 0) AS r1
      FROM p JOIN current_catalog k ON p.product_id = k.id LEFT JOIN m n ON n.product_id = p.product_id AND n.month = p.month
      LEFT JOIN m b ON b.product_id = p.product_id AND b.month + INTERVAL 1 MONTH = p.month)
SELECT month, category, round(CAST(sum(r0) AS DECIMAL(30, 6)), 2) AS revenue_before, round(CAST(sum(r1) AS DECIMAL(30, 6)), 2) AS revenue,
       round(CAST(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN (u1 - u0) * r0 / u0 ELSE 0 END) AS DECIMAL(30, 6)), 2) AS volume_effect,
       round(CAST(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN r1 - r0 - (u1 - u0) * r0 / u0 ELSE 0 END) AS DECIMAL(30, 6)), 2) AS price_effect,
       round(CAST(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN 0 ELSE r1 - r0 END) AS DECIMAL(30, 6)), 2) AS assortment_effect
FROM c GROUP BY 1, 2
