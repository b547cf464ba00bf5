WITH c AS (SELECT DISTINCT ON (product_id, warehouse, counted_at) * FROM counts_utc WHERE current_stock IS NOT NULL),
months AS (SELECT DISTINCT warehouse, CAST(date_trunc('month', counted_at) AS DATE) AS month FROM c),
moves AS (SELECT warehouse, CAST(date_trunc('month', counted_at) AS DATE) AS month, current_stock - coalesce(
            lag(current_stock) OVER (PARTITION BY product_id, warehouse ORDER BY counted_at), 0) AS moved FROM c),
latest AS (SELECT m.warehouse, m.month, c.product_id, max_by(c.current_stock, c.counted_at) AS stock
           FROM months m JOIN c ON m.warehouse = c.warehouse AND c.counted_at < m.month + INTERVAL 1 MONTH GROUP BY 1, 2, 3),
closing AS (SELECT warehouse, month, sum(stock) AS stock FROM latest GROUP BY 1, 2)
SELECT warehouse, month,
       CAST(coalesce(lag(stock) OVER (PARTITION BY warehouse ORDER BY month), 0) AS BIGINT) AS opening_stock,
       CAST(coalesce(sum_in, 0) AS BIGINT) AS units_in, CAST(coalesce(sum_out, 0) AS BIGINT) AS units_out,
       CAST(stock AS BIGINT) AS closing_stock
FROM closing JOIN (SELECT warehouse, month, sum(moved) FILTER (moved > 0) AS sum_in, -sum(moved) FILTER (moved < 0) AS sum_out
                   FROM moves GROUP BY 1, 2) USING (warehouse, month)
