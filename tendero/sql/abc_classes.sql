-- with: current_sales current_catalog sale_days valued_sales
WITH r AS (SELECT product_id, round(sum(value), 2) AS revenue FROM valued_sales GROUP BY 1),
o AS (SELECT *, CASE WHEN revenue > 0 THEN
        coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        / (SELECT sum(revenue) FROM r WHERE revenue > 0) END AS share_before FROM r)
SELECT product_id, revenue, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS class FROM o
