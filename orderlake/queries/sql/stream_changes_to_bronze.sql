SELECT decode(msg_value) AS json_value FROM order_changes
