SELECT line_id, file_name, malformed, order_id, ${order_details} FROM (${parsed_lines}) WHERE NOT is_header
