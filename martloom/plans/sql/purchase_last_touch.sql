-- uses: eligible_touches
-- Each purchase with its last touch.
SELECT * EXCLUDE (touch_no, touches) FROM eligible_touches WHERE touch_no = touches
