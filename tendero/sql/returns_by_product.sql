-- with: current_sales current_catalog
SELECT s.product_id, c.title, c.category,
       CAST(coalesce(sum(s.quantity) FILTER (WHERE s.quantity > 0), 0) AS BIGINT) AS sold_units,
       CAST(coalesce(sum(-s.quantity) FILTER (WHERE s.quantity < 0), 0) AS BIGINT) AS returned_units,
       count(*) FILTER (WHERE s.quantity < 0) AS return_sales,
       CASE WHEN coalesce(sum(s.quantity) FILTER (WHERE s.quantity > 0), 0) > 0
            THEN coalesce(sum(-s.quantity) FILTER (WHERE s.quantity < 0), 0)
                 / sum(s.quantity) FILTER (WHERE s.quantity > 0) * 100 END AS return_rate_pct
FROM current_sales s
JOIN current_catalog c ON s.product_id = c.id AND c.price IS NOT NULL AND NOT isnan(c.price)
WHERE s.quantity IS NOT NULL
GROUP BY s.product_id, c.title, c.category
HAVING coalesce(sum(-s.quantity) FILTER (WHERE s.quantity < 0), 0) > 0
