-- uses: report_lines
WITH split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
        [
            coalesce(list_position(header, 'Yield'), list_position(header, 'USDA_Yield_bu_acre')),
            list_position(header, 'Max_NDVI'),
            list_position(header, 'Max_RVI'),
            coalesce(list_position(header, 'Max_Temp'), list_position(header, 'Max_Temp_C'))
        ] AS places
    FROM report_lines WHERE line_no > 1
),
picked AS (
    SELECT *, fields[list_position(header, 'Year')] AS year_text,
        [TRY_CAST(regexp_extract(fields[i], '^[0-9.eE+-]+$') AS DOUBLE) FOR i IN places] AS parsed,
        [CASE WHEN isfinite(x) THEN x END FOR x IN parsed] AS numbers
    FROM split WHERE len(fields) = len(header) AND list_count(places) = 4
)
SELECT file_id, line_no::INT AS line_no, nullif(fields[list_position(header, 'Location')], '') AS location,
    TRY_CAST(year_text AS INT) AS year,
    numbers[1] AS yield, numbers[2] AS max_ndvi, numbers[3] AS max_rvi, numbers[4] AS max_temp
FROM picked
WHERE regexp_full_match(year_text, '[0-9]{4}')
