SELECT id, fetched_at, old_price, new_price,
       CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price * 100 END AS change_pct
FROM (
  SELECT id, fetched_at, price AS new_price,
         lag(price) OVER (PARTITION BY id ORDER BY fetched_at) AS old_price,
         lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS prev_at
  FROM (SELECT DISTINCT id, fetched_at, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
        FROM products_utc))
WHERE prev_at IS NOT NULL AND old_price IS DISTINCT FROM new_price
