-- with: current_sales current_catalog enriched_rows
SELECT rank,
       rpad(CAST(rank AS VARCHAR), 4, ' ') || ' '
       || rpad(label, CAST(greatest(45, length(label)) AS INTEGER), ' ') || ' '
       || lpad(units, CAST(greatest(15, length(units)) AS INTEGER), ' ') AS line
FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_vendido DESC, product_id, title) AS INTEGER) AS rank,
         substring(title, 1, 43) AS label, format('{:,}', total_vendido) AS units
  FROM (SELECT product_id, title, CAST(sum(quantity) AS BIGINT) AS total_vendido
        FROM enriched_rows WHERE product_id IS NOT NULL AND title IS NOT NULL
        GROUP BY product_id, title)
  ORDER BY total_vendido DESC, product_id, title
  LIMIT 10)
