-- Touches once per touch_id, current purchase lines, and the products each message promotes.
WITH t AS (SELECT * FROM crm_touches QUALIFY row_number() OVER (PARTITION BY touch_id ORDER BY received_at) = 1),
p AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1),
mp AS (SELECT DISTINCT message_id, product_id
       FROM (SELECT message_id, unnest(product_ids) AS product_id FROM crm_messages) WHERE product_id IS NOT NULL),
credited AS (
    SELECT p.purchase_id, t.message_id, epoch_us(p.purchased_at) - epoch_us(t.touched_at) AS lag_us
    FROM p
    JOIN t ON t.user_id = p.user_id AND epoch_us(t.touched_at) <= epoch_us(p.purchased_at) AND epoch_us(p.purchased_at) <= epoch_us(t.touched_at) + 2592000000000
    JOIN mp ON mp.message_id = t.message_id AND mp.product_id = p.product_id
    QUALIFY row_number() OVER (PARTITION BY p.purchase_id ORDER BY t.touched_at DESC, t.touch_id) = 1
),
ranked AS (
    SELECT m.channel, c.lag_us / 3.6e9 AS hours, row_number() OVER (PARTITION BY m.channel ORDER BY c.lag_us) AS place,
           count(*) OVER (PARTITION BY m.channel) AS n
    FROM credited c JOIN crm_messages m USING (message_id)
)
SELECT channel, count(hours) AS lines,
       min(hours) FILTER (place * 100 >= 50 * n) AS p50_hours,
       min(hours) FILTER (place * 100 >= 75 * n) AS p75_hours,
       min(hours) FILTER (place * 100 >= 90 * n) AS p90_hours,
       min(hours) FILTER (place * 100 >= 95 * n) AS p95_hours,
       min(hours) FILTER (place * 100 >= 99 * n) AS p99_hours
FROM (SELECT DISTINCT channel FROM crm_messages) LEFT JOIN ranked USING (channel)
GROUP BY channel
