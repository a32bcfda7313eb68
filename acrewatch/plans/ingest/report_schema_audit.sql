-- uses: report_lines
SELECT file_id,
    [name FOR name IN ['Yield', 'USDA_Yield_bu_acre'] IF list_contains(header, name)][1] AS yield_column,
    [name FOR name IN ['Max_Temp', 'Max_Temp_C'] IF list_contains(header, name)][1] AS temp_column,
    concat_ws(',',
        CASE WHEN yield_column IS NULL THEN 'Yield' END,
        CASE WHEN NOT list_contains(header, 'Max_NDVI') THEN 'NDVI' END,
        CASE WHEN NOT list_contains(header, 'Max_RVI') THEN 'RVI' END,
        CASE WHEN temp_column IS NULL THEN 'Temp' END
    ) AS missing,
    data_lines, ragged_lines
FROM (
    SELECT file_id, header,
        count(*) FILTER (line_no > 1 AND line != '') AS data_lines,
        count(*) FILTER (line_no > 1 AND line != '' AND len(string_split(line, ',')) != len(header)) AS ragged_lines
    FROM report_lines GROUP BY file_id, header
)
