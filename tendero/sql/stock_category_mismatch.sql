-- with: current_catalog
SELECT s.product_id, s.warehouse, s.category AS stock_category, c.category AS catalog_category,
       lower(regexp_replace(s.category, '^\s+|\s+$', '', 'g'))
         = lower(regexp_replace(c.category, '^\s+|\s+$', '', 'g')) AS same_when_normalized
FROM (SELECT DISTINCT * FROM stock_utc) s JOIN current_catalog c ON s.product_id = c.id
WHERE s.category IS NOT NULL AND c.category IS NOT NULL AND s.category <> c.category
