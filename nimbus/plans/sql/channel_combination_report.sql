-- Current purchase lines with a user, and the channels of the touches in the seven days before each.
WITH p AS (SELECT * FROM purchases WHERE true QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1),
reached AS (
    SELECT p.purchase_id, list_sort(list(DISTINCT m.channel)) AS channels
    FROM p JOIN crm_touches t ON t.user_id = p.user_id
        AND epoch_us(p.purchased_at) - epoch_us(t.touched_at) BETWEEN 0 AND 604800000000
    JOIN crm_messages m ON m.message_id = t.message_id
    GROUP BY 1
)
SELECT coalesce(r.channels, []) AS channels, count(*) AS lines, count(DISTINCT p.user_id) AS buyers,
       sum(p.amount)::DECIMAL(22, 2) AS revenue
FROM p LEFT JOIN reached r USING (purchase_id) WHERE p.user_id IS NOT NULL GROUP BY 1
