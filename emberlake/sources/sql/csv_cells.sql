-- The rows of csv_lines with their cells: without enclosing quotes, and null where empty.
SELECT *, [
    nullif(if(cell LIKE '"%"', replace(cell[2:-2], '\"', '"'), cell), '')
    FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
] AS cells
FROM csv_lines
