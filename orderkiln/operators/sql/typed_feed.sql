WITH raw AS (${present_feed})
${typed_rows}
