WITH c AS (SELECT DISTINCT ON (product_id, warehouse, counted_at) * FROM counts_utc WHERE current_stock IS NOT NULL),
p AS (SELECT *, lag(current_stock) OVER (PARTITION BY product_id, warehouse ORDER BY counted_at) AS before FROM c),
starts AS (SELECT product_id, warehouse, counted_at AS started_at,
                  (SELECT min(n.counted_at) FROM c n WHERE n.product_id = p.product_id AND n.warehouse = p.warehouse
                     AND n.counted_at > p.counted_at AND n.current_stock > 0) AS ended_at
           FROM p WHERE current_stock <= 0 AND (before IS NULL OR before > 0))
SELECT product_id, warehouse, started_at, ended_at,
       (SELECT count(*) FROM c WHERE c.product_id = s.product_id AND c.warehouse = s.warehouse
          AND c.counted_at >= started_at AND (ended_at IS NULL OR c.counted_at < ended_at)) AS counts,
       (epoch_us(ended_at) - epoch_us(started_at)) / 86400000000.0 AS days_out
FROM starts s
