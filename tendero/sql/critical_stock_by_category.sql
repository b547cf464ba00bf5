-- with: current_sales current_catalog enriched_rows
SELECT category, count(*) AS products, CAST(sum(deficit) AS BIGINT) AS total_deficit,
       arg_min(product_id, (-deficit, product_id)) AS worst_product_id
FROM (
  SELECT product_id, category, min_stock - current_stock AS deficit
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY min_stock - current_stock DESC, current_stock) AS rn
    FROM enriched_rows
    WHERE current_stock IS NOT NULL AND min_stock IS NOT NULL AND current_stock < min_stock)
  WHERE rn = 1)
GROUP BY category
