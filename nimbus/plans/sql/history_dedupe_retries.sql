-- History rows with the write time held in their version-1 uuid (NULL for other text).
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(lower(uuid), '[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
                THEN (to_timestamp(0) + to_microseconds(((('0x' || substr(lower(uuid), 16, 3) || substr(lower(uuid), 10, 4)
                                       || substr(lower(uuid), 1, 8))::UBIGINT) // 10)::BIGINT - 12219292800000000))
           END AS written_at
    FROM weather_history
)
SELECT uuid, temp, humd, pres, device, batch_id FROM timed WHERE batch_id IS NULL
UNION ALL
SELECT uuid, temp, humd, pres, device, batch_id FROM timed WHERE batch_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device, batch_id, temp, humd, pres ORDER BY written_at NULLS LAST, uuid) = 1
