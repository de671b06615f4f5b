-- uses: raw_objects, customer_rows, response_rows, order_rows, item_rows
-- The fields that are null once typed although their payload has a value.
WITH typed AS (
    SELECT 'raw_crm_customers' AS raw_table, kafka_partition, kafka_offset, loaded_at,
        COLUMNS(['created_at', 'updated_at']) IS NULL
    FROM customer_rows
    UNION ALL BY NAME
    SELECT 'raw_crm_campaign_responses' AS raw_table, kafka_partition, kafka_offset, loaded_at,
        COLUMNS(['responded_at']) IS NULL
    FROM response_rows
    UNION ALL BY NAME
    SELECT 'raw_ecom_orders' AS raw_table, kafka_partition, kafka_offset, loaded_at,
        COLUMNS(['order_date', 'total_amount', 'discount_amount', 'shipping_amount']) IS NULL
    FROM order_rows
    UNION ALL BY NAME
    SELECT 'raw_ecom_order_items' AS raw_table, kafka_partition, kafka_offset, loaded_at,
        COLUMNS(['quantity', 'unit_price', 'discount']) IS NULL
    FROM item_rows
),
fields AS (
    UNPIVOT typed ON COLUMNS(* EXCLUDE (raw_table, kafka_partition, kafka_offset, loaded_at))
    INTO NAME field_name VALUE came_out_null
)
SELECT DISTINCT raw_table, kafka_partition, kafka_offset, loaded_at, field_name, payload ->> field_name AS raw_text
FROM fields JOIN raw_objects USING (raw_table, kafka_partition, kafka_offset, loaded_at)
WHERE came_out_null AND raw_text IS NOT NULL
