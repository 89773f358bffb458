SELECT file_name, record_number, texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS order_date,
       texts[4] AS status, texts[5] AS channel, texts[6] AS total_amount, texts[7] AS shipping_cost
FROM landed_texts
WHERE table_name = 'stg_orders'
