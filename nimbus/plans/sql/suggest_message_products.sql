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
follows AS (
    SELECT DISTINCT r.message_id, r.user_id, l.product_id
    FROM reached r JOIN lines l ON l.user_id = r.user_id AND l.bought >= r.t AND l.bought <= r.t + 604800000000
),
active AS (SELECT message_id, count(DISTINCT user_id) AS active FROM follows GROUP BY message_id),
usual AS (SELECT product_id, count(DISTINCT user_id) AS usual FROM lines GROUP BY product_id),
counted AS (SELECT message_id, product_id, count(*) AS buyers FROM follows GROUP BY message_id, product_id)
SELECT message_id, product_id, active, buyers,
       CAST(buyers * (SELECT count(DISTINCT user_id) FROM lines) AS DOUBLE) / CAST(active * usual AS DOUBLE) AS lift,
       EXISTS (SELECT 1 FROM mp WHERE mp.message_id = c.message_id AND mp.product_id = c.product_id) AS mapped
FROM counted c JOIN active USING (message_id) JOIN usual USING (product_id)
WHERE buyers >= 3 AND buyers * (SELECT count(DISTINCT user_id) FROM lines) >= 2 * active * usual
