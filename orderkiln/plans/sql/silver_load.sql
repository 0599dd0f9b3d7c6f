${camel_case_columns}
