-- Touches once per touch_id, current purchase lines, and the products each message promotes.
WITH t AS (SELECT * FROM crm_touches QUALIFY row_number() OVER (PARTITION BY touch_id ORDER BY received_at) = 1),
p AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1),
mp AS (SELECT DISTINCT message_id, product_id
       FROM (SELECT message_id, unnest(product_ids) AS product_id FROM crm_messages) WHERE product_id IS NOT NULL),
events AS (SELECT touch_id, user_id, message_id, kind, epoch_us(touched_at) AS moment_us FROM t),
lines AS (SELECT user_id, product_id, epoch_us(purchased_at) AS bought FROM p WHERE user_id IS NOT NULL),
sends AS (SELECT * FROM events WHERE kind = 'sent'),
reported AS (
    SELECT * FROM sends
    WHERE moment_us - 604800000000 >= (SELECT min(moment_us) FROM sends) AND moment_us + 604800000000 <= (SELECT max(bought) FROM lines)
),
judged AS (
    SELECT (SELECT count(*) FROM sends s WHERE s.user_id = r.user_id AND s.moment_us >= r.moment_us - 604800000000 AND s.moment_us < r.moment_us) AS recent_sends,
           EXISTS (SELECT 1 FROM events e WHERE e.kind = 'opened' AND e.user_id = r.user_id AND e.message_id = r.message_id
                   AND e.moment_us BETWEEN r.moment_us AND r.moment_us + 604800000000) AS opened,
           EXISTS (SELECT 1 FROM events e WHERE e.kind = 'clicked' AND e.user_id = r.user_id AND e.message_id = r.message_id
                   AND e.moment_us BETWEEN r.moment_us AND r.moment_us + 604800000000) AS clicked,
           EXISTS (SELECT 1 FROM lines l JOIN mp USING (product_id) WHERE l.user_id = r.user_id AND mp.message_id = r.message_id
                   AND l.bought BETWEEN r.moment_us AND r.moment_us + 604800000000) AS bought
    FROM reported r
)
SELECT recent_sends, count(*) AS sends, count(*) FILTER (opened) AS opened, count(*) FILTER (clicked) AS clicked, count(*) FILTER (bought) AS bought
FROM judged GROUP BY recent_sends
