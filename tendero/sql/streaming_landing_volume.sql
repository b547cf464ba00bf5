SELECT landing_day, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM (SELECT CAST(loaded_at AS DATE) AS landing_day, sale_id, loaded_at,
             count(*) AS copies, max(quantity) AS quantity
      FROM sales_utc GROUP BY 1, 2, 3)
GROUP BY landing_day
