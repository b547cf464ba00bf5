-- with: current_catalog
SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS normal_form,
       list_sort(list(DISTINCT category)) AS variants, count(*) AS products
FROM current_catalog WHERE category IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT category) >= 2
