-- with: sale_days
SELECT sale_id, loaded_at, sale_day,
       CASE WHEN txt IS NULL OR txt = '' THEN 'missing'
            WHEN sale_day IS NULL THEN 'invalid'
            WHEN regexp_matches(txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN 'iso'
            WHEN regexp_matches(txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ') THEN 'iso_time'
            ELSE 'dmy' END AS date_format
FROM sale_days
