WITH months AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM sales_utc),
ends AS (SELECT month, month + INTERVAL 1 MONTH AS until FROM months),
s AS (SELECT month, sale_id,
             max_by(struct_pack(p := product_id, q := quantity, c := cost), loaded_at) AS v
      FROM ends JOIN sales_utc ON loaded_at < until GROUP BY 1, 2),
p AS (SELECT month, id, max_by(struct_pack(price := price), fetched_at) AS v
      FROM ends JOIN products_utc ON fetched_at < until GROUP BY 1, 2),
w AS (SELECT month, product_id, warehouse, max_by(struct_pack(c := current_stock, m := min_stock), counted_at) AS v
      FROM ends JOIN counts_utc ON counted_at < until GROUP BY 1, 2, 3),
kept AS (SELECT s.month, s.v.p AS id, s.v.q AS q, p.v.price AS price, CASE WHEN isnan(s.v.c) THEN NULL ELSE s.v.c END AS cost
         FROM s JOIN p ON s.month = p.month AND s.v.p = p.id
         WHERE s.v.q IS NOT NULL AND p.v.price IS NOT NULL AND NOT isnan(p.v.price)),
low AS (SELECT DISTINCT k.month, k.id FROM kept k JOIN w ON k.month = w.month AND k.id = w.product_id WHERE w.v.c < w.v.m),
seq AS (SELECT month, lag(month) OVER (ORDER BY month) AS prev, lead(month) OVER (ORDER BY month) AS next FROM months),
totals AS (SELECT month, count(*) AS sales, sum(q) AS units, sum(q * price) AS revenue, sum(q * (price - cost)) AS profit
           FROM kept GROUP BY 1)
SELECT month, coalesce(sales, 0) AS sales, CAST(coalesce(units, 0) AS BIGINT) AS units, coalesce(revenue, 0.0) AS revenue,
       coalesce(profit, 0.0) AS profit, (SELECT count(*) FROM low WHERE low.month = seq.month) AS critical,
       (SELECT count(*) FROM low WHERE low.month = seq.month
          AND NOT EXISTS (FROM low b WHERE b.month = seq.prev AND b.id = low.id)) AS newly_critical,
       (SELECT count(*) FROM low WHERE low.month = seq.prev
          AND NOT EXISTS (FROM low b WHERE b.month = seq.month AND b.id = low.id)) AS recovered
FROM seq LEFT JOIN totals USING (month)
