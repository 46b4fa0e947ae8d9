-- The top-level entries of each different payload that is a JSON object; of a repeated key, the last.
SELECT raw_data, key, type, text,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(text AS TIMESTAMP) END AS time,
       CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d')
            THEN try_strptime(text, '%m/%d/%Y %H:%M') END AS slash_time,
       CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(text) AS DOUBLE) END AS number
FROM (
    SELECT raw_data, entry.key, entry.type, entry.value ->> '$' AS text
    FROM (SELECT DISTINCT raw_data FROM raw_trips),
         json_each(CASE WHEN try(json_type(raw_data)) = 'OBJECT' THEN raw_data END) AS entry
    QUALIFY row_number() OVER (PARTITION BY raw_data, entry.key ORDER BY entry.id DESC) = 1
)
