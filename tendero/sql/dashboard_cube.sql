-- with: current_sales current_catalog sale_days valued_sales
WITH v AS (SELECT *, CAST(date_trunc('month', sale_day) AS DATE) AS month,
                  upper(regexp_replace(store_code, '^\s+|\s+$', '', 'g')) AS channel FROM valued_sales)
SELECT grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(channel) = 0 AS by_channel,
       month, category, channel, count(*) AS sales, count(DISTINCT product_id) AS products,
       CAST(sum(quantity) AS BIGINT) AS units, sum(value) AS revenue, coalesce(sum(profit), 0.0) AS profit
FROM v GROUP BY CUBE (month, category, channel)
