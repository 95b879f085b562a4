SELECT * FROM int_order_items__enriched
