-- with: current_sales current_catalog enriched_rows
SELECT category,
       rpad(label, CAST(greatest(25, length(label)) AS INTEGER), ' ') || ' '
       || lpad(u, CAST(greatest(12, length(u)) AS INTEGER), ' ') || ' $'
       || lpad(v, CAST(greatest(14, length(v)) AS INTEGER), ' ') || ' $'
       || lpad(r, CAST(greatest(14, length(r)) AS INTEGER), ' ') AS line
FROM (
  SELECT category, substring(category, 1, 23) AS label,
         format('{:,}', CAST(sum(quantity) AS BIGINT)) AS u,
         format('{:,.2f}', CAST(coalesce(sum(total_sale_value), 0) AS DOUBLE)) AS v,
         format('{:,.2f}', CAST(coalesce(sum(rentabilidad), 0) AS DOUBLE)) AS r
  FROM enriched_rows WHERE category IS NOT NULL GROUP BY category)
