SELECT file_name, line_no, order_id, reasons IS NULL AS accepted, reasons
FROM {{screened_lines}}
