SELECT id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) IS NULL AS is_current,
       title, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, category
FROM (SELECT *, row_number() OVER (PARTITION BY id, fetched_at) AS rn FROM products_utc)
WHERE rn = 1
