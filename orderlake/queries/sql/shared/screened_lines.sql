-- Every export line with the order rules that it breaks.
SELECT *,
       if(is_corrupt, 'corrupt', nullif(concat_ws(',',
           if(price > 0, NULL, 'price'),
           if(quantity > 0, NULL, 'quantity'),
           if(order_id IS NULL, 'order_id', NULL),
           if(has_order_date AND order_date IS NULL, 'order_date', NULL)), '')) AS reasons
FROM {{typed_lines}}
