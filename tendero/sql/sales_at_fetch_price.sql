-- with: current_sales sale_days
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
now AS (SELECT id, price AS price_now FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM fetches)
        WHERE rn = 1)
SELECT s.sale_id, s.product_id, s.sale_day, s.quantity, a.price_at_sale, n.price_now,
       s.quantity * a.price_at_sale AS value_at_sale, s.quantity * n.price_now AS value_now
FROM sales s LEFT JOIN at_sale a ON s.sale_id = a.sale_id LEFT JOIN now n ON s.product_id = n.id
