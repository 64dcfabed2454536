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
vals AS (
    SELECT DISTINCT device, measure, epoch_us(event_time) AS t, CAST(value AS DOUBLE) AS x
    FROM (SELECT device, event_time, 'temp' AS measure, temp AS value FROM readings
          UNION ALL SELECT device, event_time, 'humd', humd FROM readings
          UNION ALL SELECT device, event_time, 'pres', pres FROM readings)
    WHERE device IS NOT NULL AND event_time IS NOT NULL AND value IS NOT NULL
),
whole AS (
    SELECT device, measure, count(*) AS n, avg(x) AS mean FROM vals GROUP BY device, measure HAVING min(x) < max(x)
),
spread AS (SELECT device, measure, sum((x - mean) * (x - mean)) AS squares FROM vals JOIN whole USING (device, measure) GROUP BY device, measure),
splits AS (
    SELECT DISTINCT device, measure, t,
           count(*) OVER w AS n_before, avg(x) OVER w AS mean_before,
           count(*) OVER v AS n_after, avg(x) OVER v AS mean_after
    FROM vals
    WINDOW w AS (PARTITION BY device, measure ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           v AS (PARTITION BY device, measure ORDER BY t RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
judged AS (
    SELECT s.*, (n_before * (mean_before - mean) ** 2 + n_after * (mean_after - mean) ** 2) / squares AS explained
    FROM splits s JOIN whole USING (device, measure) JOIN spread USING (device, measure)
    WHERE n_before >= 10 AND n_after >= 10
),
best AS (SELECT *, max(explained) OVER (PARTITION BY device, measure) AS most FROM judged)
SELECT device, measure, to_timestamp(0) + to_microseconds(t) AS shifted_at, mean_before, mean_after, explained
FROM best WHERE explained >= most - 1e-9
QUALIFY row_number() OVER (PARTITION BY device, measure ORDER BY t) = 1
