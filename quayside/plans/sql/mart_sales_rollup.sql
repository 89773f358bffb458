WITH at_every_level AS (
    SELECT grouping_level, customer_id, total_amount, shipping_cost,
           if(grouping_level < 3, CAST(date_trunc('month', order_date) AS DATE), NULL) AS order_month,
           if(grouping_level < 2, region_id, NULL) AS region_id,
           if(grouping_level < 1, channel, NULL) AS channel
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS grouping_level FROM current_orders)
    LEFT JOIN current_customers USING (customer_id)
)
SELECT grouping_level, order_month, region_id, channel, region_name,
       count(*) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 2)) AS total_amount,
       CAST(coalesce(sum(shipping_cost), 0) AS DECIMAL(38, 2)) AS shipping_cost
FROM at_every_level LEFT JOIN current_regions USING (region_id)
GROUP BY ALL
