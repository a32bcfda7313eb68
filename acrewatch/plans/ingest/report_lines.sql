-- Every line of every saved report, beside its file's header.
WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM report_files
)
SELECT file_id, string_split(lines[1], ',') AS header, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM files
