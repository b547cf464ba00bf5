-- with: current_sales current_catalog enriched_rows
SELECT p.product_id, p.title, p.category, p.units, p.revenue, p.profit,
       CASE WHEN p.revenue <> 0 THEN p.profit / p.revenue * 100 END AS margin_pct,
       p.product_id IN (SELECT product_id FROM enriched_rows
                        WHERE current_stock IS NOT NULL AND min_stock IS NOT NULL
                          AND current_stock < min_stock) AS critical
FROM (SELECT product_id, title, category, CAST(sum(quantity) AS BIGINT) AS units,
             coalesce(sum(total_sale_value), 0) AS revenue, coalesce(sum(rentabilidad), 0) AS profit
      FROM enriched_rows WHERE product_id IS NOT NULL
      GROUP BY product_id, title, category) p
