SELECT count(*) FILTER (WHERE NOT (
         txt IS NULL OR txt = ''
         OR (regexp_matches(txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             AND try_strptime(txt, '%Y-%m-%d') IS NOT NULL)
         OR (regexp_matches(txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             AND try_strptime(txt, '%Y-%m-%d %H:%M:%S') IS NOT NULL))) AS n
FROM (SELECT regexp_replace(sale_date, '^\s+|\s+$', '', 'g') AS txt FROM enriched_rows)
