-- uses: stg_crm_customers, stg_ecom_orders, stg_ecom_order_items, response_rows
-- The references without a parent.
SELECT relation, orphan_key, count(*) AS child_rows
FROM (
    SELECT 'item_order', order_id FROM stg_ecom_order_items ANTI JOIN stg_ecom_orders USING (order_id)
    UNION ALL
    SELECT 'order_customer', lower(customer_email)
    FROM stg_ecom_orders ANTI JOIN stg_crm_customers ON lower(customer_email) = lower(email)
    UNION ALL
    SELECT 'response_customer', customer_id FROM response_rows ANTI JOIN stg_crm_customers USING (customer_id)
) AS orphans(relation, orphan_key)
WHERE orphan_key IS NOT NULL
GROUP BY ALL
