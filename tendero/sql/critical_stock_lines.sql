-- with: current_sales current_catalog enriched_rows
SELECT product_id,
       rpad(label, CAST(greatest(40, length(label)) AS INTEGER), ' ') || ' '
       || lpad(CAST(current_stock AS VARCHAR), CAST(greatest(12, length(CAST(current_stock AS VARCHAR))) AS INTEGER), ' ') || ' '
       || lpad(CAST(min_stock AS VARCHAR), CAST(greatest(12, length(CAST(min_stock AS VARCHAR))) AS INTEGER), ' ') || ' '
       || lpad(CAST(deficit AS VARCHAR), CAST(greatest(10, length(CAST(deficit AS VARCHAR))) AS INTEGER), ' ') AS line
FROM (
  SELECT product_id, current_stock, min_stock, min_stock - current_stock AS deficit,
         CASE WHEN title IS NULL THEN 'ID: ' || CAST(product_id AS VARCHAR)
              ELSE substring(title, 1, 38) END AS label
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY min_stock - current_stock DESC, current_stock) AS rn
    FROM enriched_rows
    WHERE current_stock IS NOT NULL AND min_stock IS NOT NULL AND current_stock < min_stock)
  WHERE rn = 1)
