-- Readings as parsed from the weather topic: the "str" member of a JSON envelope (else the
-- whole text) split on commas; strict finite numbers; epoch seconds rounded to microseconds.
WITH txt AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS text
    FROM weather_messages
),
lines AS (
    SELECT *,
           CASE WHEN coalesce(try(json_valid(text) AND json_type(text) = 'OBJECT'
                                  AND json_type(text, '$.str') = 'VARCHAR'), false)
                THEN json_extract_string(text, '$.str') ELSE text END AS line
    FROM txt
),
fields AS (SELECT *, string_split(line, ',') AS f FROM lines),
nums AS (
    SELECT *,
           f[2] AS device,
           try_cast(nullif(regexp_extract(f[3], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS t_raw,
           try_cast(nullif(regexp_extract(f[4], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS h_raw,
           try_cast(nullif(regexp_extract(f[5], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS p_raw,
           try_cast(nullif(regexp_extract(f[1], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DECIMAL(38,10)) AS e_raw
    FROM fields
),
readings AS (
    SELECT topic, "partition", "offset", "timestamp", value, text, f, device,
           CASE WHEN NOT isinf(t_raw) THEN t_raw END AS temp,
           CASE WHEN NOT isinf(h_raw) THEN h_raw END AS humd,
           CASE WHEN NOT isinf(p_raw) THEN p_raw END AS pres,
           try(to_timestamp(0) + to_microseconds(CAST(round(e_raw, 6) * 1000000 AS BIGINT))) AS event_time
    FROM nums
),
distinct_readings AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
)
SELECT device, avg(temp::DOUBLE) AS temp, avg(humd::DOUBLE) AS humd, avg(pres::DOUBLE) AS pres FROM readings GROUP BY device
