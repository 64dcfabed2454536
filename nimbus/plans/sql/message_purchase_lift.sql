-- Touches once per touch_id, current purchase lines, and the products each message promotes.
WITH t AS (SELECT * FROM crm_touches QUALIFY row_number() OVER (PARTITION BY touch_id ORDER BY received_at) = 1),
p AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1),
mp AS (SELECT DISTINCT message_id, product_id
       FROM (SELECT message_id, unnest(product_ids) AS product_id FROM crm_messages) WHERE product_id IS NOT NULL),
reached AS (
    SELECT message_id, user_id, min(epoch_us(touched_at)) AS t FROM t
    WHERE message_id IN (SELECT message_id FROM crm_messages) GROUP BY message_id, user_id
),
lines AS (SELECT user_id, product_id, epoch_us(purchased_at) AS bought FROM p WHERE user_id IS NOT NULL),
recipients AS (
    SELECT * FROM reached
    WHERE t - 604800000000 >= (SELECT min(bought) FROM lines) AND t + 604800000000 <= (SELECT max(bought) FROM lines)
),
hits AS (
    SELECT r.message_id, r.user_id, bool_or(l.bought < r.t) AS before, bool_or(l.bought >= r.t) AS after
    FROM recipients r
    JOIN mp ON mp.message_id = r.message_id
    JOIN lines l ON l.user_id = r.user_id AND l.product_id = mp.product_id AND l.bought >= r.t - 604800000000 AND l.bought < r.t + 604800000000
    GROUP BY r.message_id, r.user_id
)
SELECT m.message_id, count(r.user_id) AS recipients, count(*) FILTER (h.before) AS buyers_before, count(*) FILTER (h.after) AS buyers_after,
       CASE WHEN count(r.user_id) > 0
            THEN (count(*) FILTER (h.after) - count(*) FILTER (h.before)) / CAST(count(r.user_id) AS DOUBLE) END AS lift
FROM crm_messages m
LEFT JOIN recipients r USING (message_id)
LEFT JOIN hits h ON h.message_id = r.message_id AND h.user_id = r.user_id
GROUP BY m.message_id
