-- Touches once per touch_id, current purchase lines, and the products each message promotes.
WITH t AS (SELECT * FROM crm_touches QUALIFY row_number() OVER (PARTITION BY touch_id ORDER BY received_at) = 1),
p AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1),
mp AS (SELECT DISTINCT message_id, product_id
       FROM (SELECT message_id, unnest(product_ids) AS product_id FROM crm_messages) WHERE product_id IS NOT NULL),
cand AS (
    SELECT p.purchase_id, p.order_id, p.user_id, p.product_id, p.amount, p.quantity, p.purchased_at,
           t.message_id, t.touch_id, t.touched_at
    FROM p
    JOIN t ON t.user_id = p.user_id AND epoch_us(t.touched_at) <= epoch_us(p.purchased_at) AND epoch_us(p.purchased_at) <= epoch_us(t.touched_at) + 604800000000
    JOIN mp ON mp.message_id = t.message_id AND mp.product_id = p.product_id
),
last_touch AS (
    SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY touched_at DESC, touch_id) = 1
),
first_touch AS (
    SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY touched_at, touch_id) = 1
)
SELECT upper(trim(s.country)) AS country, count(DISTINCT c.user_id) AS buyers, count(*) AS lines,
       sum(c.amount)::DECIMAL(22,2) AS revenue
FROM last_touch c LEFT JOIN shoppers s ON s.user_id = c.user_id GROUP BY 1
