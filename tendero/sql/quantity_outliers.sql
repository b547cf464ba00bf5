-- with: current_sales
WITH s AS (SELECT * FROM current_sales WHERE product_id IS NOT NULL AND quantity > 0),
m AS (SELECT product_id, median(quantity) AS usual_quantity, count(*) AS product_sales, sum(quantity) AS units
      FROM s GROUP BY 1)
SELECT sale_id, s.product_id, quantity, usual_quantity, product_sales, quantity / units AS unit_share
FROM s JOIN m ON s.product_id = m.product_id WHERE quantity > 10 * usual_quantity
