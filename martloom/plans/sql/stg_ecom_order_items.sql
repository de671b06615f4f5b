-- uses: item_rows
-- The current state of each order line.
SELECT
    * EXCLUDE (deleted, kafka_offset, kafka_partition),
    try_cast(round((1 - ifnull(discount, 0)) * quantity * unit_price::DECIMAL(24, 2), 2) AS DECIMAL(12, 2)) AS line_total
FROM item_rows
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC, kafka_offset DESC, kafka_partition DESC) = 1
