-- with: current_catalog
SELECT title, count(*) AS products, list_sort(list(id)) AS ids
FROM current_catalog WHERE title IS NOT NULL
GROUP BY title HAVING count(*) >= 2
