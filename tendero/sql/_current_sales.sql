SELECT s.sale_id, s.product_id, s.quantity, s.sale_date, s.cost, s.price, s.store_code,
       s.source_file, s.loaded_at, CAST(v.versions AS INTEGER) AS versions
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn
      FROM sales_utc) s
JOIN (SELECT sale_id AS vid, count(DISTINCT loaded_at) AS versions
      FROM sales_utc GROUP BY sale_id) v ON s.sale_id = v.vid
WHERE s.rn = 1
