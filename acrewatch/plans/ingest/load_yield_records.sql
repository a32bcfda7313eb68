WITH bodies AS (
    SELECT response_id, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.data[*]') AS records
    FROM yield_responses
),
elements AS (SELECT response_id, unnest(records) AS record, generate_subscripts(records, 1) AS i FROM bodies)
SELECT response_id, (i - 1)::INT AS record_idx,
    record ->> 'state_name' AS state_name,
    record ->> 'county_name' AS county_name,
    TRY_CAST(record ->> 'year' AS INT) AS year,
    record ->> 'commodity_desc' AS commodity_desc,
    record ->> 'statisticcat_desc' AS statisticcat_desc,
    record ->> 'unit_desc' AS unit_desc,
    record ->> 'Value' AS value_text,
    [
        number
        FOR number IN [TRY_CAST(regexp_extract(replace(value_text, ',', ''), '^\s*([0-9.eE+-]+)\s*$', 1) AS DOUBLE)]
        IF isfinite(number)
    ][1] AS value_number
FROM elements
