SELECT sale_id, loaded_at, txt,
       CASE
         WHEN regexp_matches(txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN CAST(try_strptime(txt, '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN CAST(try_strptime(txt, '%Y-%m-%d %H:%M:%S') AS DATE)
         WHEN regexp_matches(txt, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
           THEN CAST(try_strptime(txt, '%d/%m/%Y') AS DATE)
       END AS sale_day
FROM (SELECT DISTINCT sale_id, loaded_at,
             regexp_replace(sale_date, '^\s+|\s+$', '', 'g') AS txt
      FROM sales_utc)
