-- with: sale_days current_catalog
WITH v AS (SELECT s.sale_id, s.product_id, s.quantity, s.loaded_at, CAST(date_trunc('month', d.sale_day) AS DATE) AS month,
                  date_trunc('month', d.sale_day) + INTERVAL 1 MONTH AS closes
           FROM (SELECT DISTINCT ON (sale_id, loaded_at) * FROM sales_utc) s
           JOIN sale_days d ON s.sale_id = d.sale_id AND s.loaded_at = d.loaded_at),
m AS (SELECT DISTINCT month, closes FROM v WHERE month IS NOT NULL),
closed AS (SELECT m.month, v.sale_id, max_by(struct_pack(p := product_id, q := quantity, month := v.month), loaded_at) AS s,
                  TRUE AS at_close FROM m JOIN v ON v.loaded_at < m.closes GROUP BY 1, 2),
latest AS (SELECT sale_id, max_by(struct_pack(p := product_id, q := quantity, month := month), loaded_at) AS s,
                  min(loaded_at) AS first_at, max(loaded_at) AS last_at FROM v GROUP BY 1),
price AS (SELECT id, price FROM current_catalog WHERE price IS NOT NULL AND NOT isnan(price)),
both_sides AS (
  SELECT month, sale_id, s.q AS q, s.q * price AS value, TRUE AS at_close FROM closed JOIN price ON s.p = price.id
  WHERE s.month = month AND s.q IS NOT NULL
  UNION ALL
  SELECT s.month, sale_id, s.q, s.q * price, FALSE FROM latest JOIN price ON s.p = price.id
  WHERE s.month IS NOT NULL AND s.q IS NOT NULL)
SELECT b.month, CAST(coalesce(sum(q) FILTER (at_close), 0) AS BIGINT) AS units_at_close,
       coalesce(sum(value) FILTER (at_close), 0.0) AS revenue_at_close,
       CAST(coalesce(sum(q) FILTER (NOT at_close), 0) AS BIGINT) AS units_now,
       coalesce(sum(value) FILTER (NOT at_close), 0.0) AS revenue_now,
       count(DISTINCT b.sale_id) FILTER (NOT at_close AND first_at >= closes) AS late_sales,
       count(DISTINCT b.sale_id) FILTER (first_at < closes AND last_at >= closes) AS corrected_sales
FROM both_sides b JOIN m ON b.month = m.month JOIN latest l ON b.sale_id = l.sale_id GROUP BY 1
