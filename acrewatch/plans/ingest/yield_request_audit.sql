-- uses: corn_yield_records
WITH firsts AS (
    SELECT response_id, value_number FROM corn_yield_records
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY record_idx) = 1
),
checked AS (
    SELECT r.*,
        CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'no_body'
            WHEN NOT json_valid(payload) THEN 'malformed'
            WHEN r.response_id NOT IN (SELECT response_id FROM load_yield_records) THEN 'no_data'
            WHEN firsts.response_id IS NULL THEN 'no_corn_yield'
            WHEN value_number IS NULL THEN 'unparseable'
            ELSE 'ok' END AS verdict
    FROM yield_responses r LEFT JOIN firsts USING (response_id)
)
SELECT state_name, county_name, crop_year, count(*) AS attempts, count(*) FILTER (verdict = 'ok') AS ok_attempts,
    max(c.response_id) AS response_id, arg_max(verdict, c.response_id) AS outcome
FROM checked c
GROUP BY ALL
