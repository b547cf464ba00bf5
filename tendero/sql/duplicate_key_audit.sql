-- with: current_sales current_catalog enriched_rows
WITH rep AS (SELECT product_id, count(*) AS stock_rows FROM stock_utc
             GROUP BY product_id HAVING count(*) > 1),
dis AS (SELECT product_id, count(*) AS distinct_rows
        FROM (SELECT DISTINCT * FROM stock_utc) GROUP BY product_id),
kept AS (SELECT product_id, count(DISTINCT sale_id) AS kept_sales FROM enriched_rows
         GROUP BY product_id)
SELECT rep.product_id, CAST(rep.stock_rows AS BIGINT) AS stock_rows,
       CAST(dis.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(coalesce(kept.kept_sales, 0) AS BIGINT) AS kept_sales,
       CAST(coalesce(kept.kept_sales, 0) * (rep.stock_rows - 1) AS BIGINT) AS extra_rows
FROM rep JOIN dis ON rep.product_id = dis.product_id
LEFT JOIN kept ON rep.product_id = kept.product_id
