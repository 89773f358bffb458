WITH RECURSIVE contacts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM current_customers WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g')
    FROM current_customers WHERE regexp_matches(phone, '[0-9]')
), labels (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM current_customers
    UNION ALL
    SELECT contacts.customer_id, min(offered)
    FROM (SELECT contact, min(group_id) AS offered FROM labels JOIN contacts USING (customer_id) GROUP BY contact)
    JOIN contacts USING (contact)
    JOIN recurring.labels held USING (customer_id)
    WHERE offered < held.group_id
    GROUP BY contacts.customer_id
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
