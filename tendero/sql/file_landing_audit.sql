-- with: sale_days
WITH rec AS (
  SELECT source_file, sale_id, loaded_at, count(*) AS copies
  FROM sales_utc GROUP BY source_file, sale_id, loaded_at),
firsts AS (SELECT sale_id AS fid, min(loaded_at) AS first_at FROM sales_utc GROUP BY sale_id)
SELECT rec.source_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE rec.loaded_at > firsts.first_at) AS corrections,
       count(*) FILTER (WHERE d.sale_day < CAST(rec.loaded_at AS DATE) - 7)
           AS late_records,
       min(rec.loaded_at) AS first_loaded_at
FROM rec JOIN firsts ON rec.sale_id = firsts.fid
JOIN sale_days d ON rec.sale_id = d.sale_id AND rec.loaded_at = d.loaded_at
GROUP BY rec.source_file
