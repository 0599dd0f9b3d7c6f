SELECT row_id AS rowId, ${camel_case_names} FROM (${cleaned_feed})
