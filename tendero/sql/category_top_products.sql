-- with: current_sales current_catalog enriched_rows
SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, title, units
FROM (
  SELECT category, product_id, title, CAST(sum(quantity) AS BIGINT) AS units,
         row_number() OVER (PARTITION BY category
                            ORDER BY sum(quantity) DESC, product_id, title) AS rnk
  FROM enriched_rows
  WHERE category IS NOT NULL AND product_id IS NOT NULL AND title IS NOT NULL
  GROUP BY category, product_id, title)
WHERE rnk <= 3
