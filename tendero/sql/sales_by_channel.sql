-- with: current_sales current_catalog enriched_rows
SELECT upper(regexp_replace(store_code, '^\s+|\s+$', '', 'g')) AS channel,
       coalesce(list_sort(list(DISTINCT store_code) FILTER (WHERE store_code IS NOT NULL)), []) AS spellings,
       count(DISTINCT sale_id) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       coalesce(sum(total_sale_value), 0) AS revenue, coalesce(sum(rentabilidad), 0) AS profit
FROM (SELECT DISTINCT ON (sale_id) * FROM enriched_rows)
GROUP BY 1
