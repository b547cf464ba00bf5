-- with: current_sales current_catalog enriched_rows
SELECT title, CAST(row_number() OVER (ORDER BY rentabilidad DESC, title) AS INTEGER) AS position,
       rpad(label, CAST(greatest(45, length(label)) AS INTEGER), ' ') || ' $'
       || lpad(r, CAST(greatest(19, length(r)) AS INTEGER), ' ') AS line
FROM (
  SELECT title, rentabilidad, substring(title, 1, 43) AS label,
         format('{:,.2f}', rentabilidad) AS r
  FROM (SELECT title, CAST(coalesce(sum(rentabilidad), 0) AS DOUBLE) AS rentabilidad
        FROM enriched_rows WHERE title IS NOT NULL GROUP BY title
        ORDER BY rentabilidad DESC, title LIMIT 5))
