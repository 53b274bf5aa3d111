SELECT product_name, count(*) AS all_orders, sum(quantity)::BIGINT AS all_quantity,
       avg(price) AS all_avg_price, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (is_newest) AS latest_orders,
       coalesce(sum(quantity) FILTER (is_newest), 0)::BIGINT AS latest_quantity,
       avg(price) FILTER (is_newest) AS latest_avg_price,
       all_orders / nullif(latest_orders, 0) AS overcount_ratio
FROM {{snapshots}}
GROUP BY product_name
