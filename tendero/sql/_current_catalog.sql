SELECT p.id, p.title, p.price, p.description, p.category, p.image, p.rating, p.fetched_at,
       f.first_fetched_at, CAST(f.fetches AS INTEGER) AS fetches
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
      FROM products_utc) p
JOIN (SELECT id AS fid, min(fetched_at) AS first_fetched_at, count(DISTINCT fetched_at) AS fetches
      FROM products_utc GROUP BY id) f ON p.id = f.fid
WHERE p.rn = 1
