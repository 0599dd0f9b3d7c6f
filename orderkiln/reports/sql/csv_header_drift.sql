WITH files AS (
    SELECT file_name, coalesce(header, []) AS names, ${source_column_names} AS expected,
           count(*) - 1 AS record_count, count(*) FILTER (malformed) AS malformed_records,
           count(*) FILTER (len(fields) < len(header)) AS short_records
    FROM (${parsed_lines})
    GROUP BY file_name, header
),
placed AS (
    SELECT *, [list_position(names, name) FOR name IN expected IF name IN names] AS places FROM files
)
SELECT file_name, array_to_string([name FOR name IN expected IF name NOT IN names], ',') AS absent_columns,
       array_to_string([name FOR name IN names IF name NOT IN expected], ',') AS unknown_columns,
       places <> list_sort(places) AS reordered, record_count, malformed_records, short_records
FROM placed
