-- with: current_catalog
WITH r AS (SELECT DISTINCT ON (s.sale_id, s.loaded_at) s.sale_id, s.loaded_at, s.source_file,
                  CASE WHEN c.price IS NULL OR isnan(c.price) THEN 0 ELSE coalesce(s.quantity, 0) END AS units,
                  CASE WHEN c.price IS NULL OR isnan(c.price) THEN 0 ELSE coalesce(s.quantity * c.price, 0) END AS value
           FROM sales_utc s LEFT JOIN current_catalog c ON s.product_id = c.id),
now AS (SELECT sale_id, max_by(struct_pack(f := source_file, u := units, v := value), loaded_at) AS c FROM r GROUP BY 1),
rest AS (SELECT n.sale_id, max_by(struct_pack(u := r.units, v := r.value), r.loaded_at) AS c
         FROM now n JOIN r ON n.sale_id = r.sale_id AND r.source_file <> n.c.f GROUP BY 1)
SELECT f.source_file, count(n.sale_id) FILTER (rest.sale_id IS NULL) AS removed_sales, count(rest.sale_id) AS restored_sales,
       CAST(coalesce(sum(coalesce(rest.c.u, 0) - n.c.u), 0) AS BIGINT) AS units_change,
       round(coalesce(sum(coalesce(rest.c.v, 0) - n.c.v), 0), 2) AS revenue_change
FROM (SELECT DISTINCT source_file FROM sales_utc) f LEFT JOIN now n ON n.c.f = f.source_file
LEFT JOIN rest ON n.sale_id = rest.sale_id GROUP BY 1
