-- Every order line numbered 1..N by order id, then line id; NULL order ids first.
SELECT order_item_id,
       row_number() OVER (ORDER BY order_id ASC NULLS FIRST, order_item_id ASC NULLS FIRST) AS line_number
FROM sales_order_items
