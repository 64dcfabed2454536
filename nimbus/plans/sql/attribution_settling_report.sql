-- Every report sees only what had arrived before its moment; days are UTC days since the epoch.
WITH mp AS (SELECT DISTINCT message_id, product_id
            FROM (SELECT message_id, unnest(product_ids) AS product_id FROM crm_messages) WHERE product_id IS NOT NULL),
touched AS (
    SELECT DISTINCT user_id, product_id, epoch_us(touched_at) AS moment_us, epoch_us(received_at) AS received
    FROM crm_touches JOIN mp USING (message_id)
),
versions AS (
    SELECT DISTINCT purchase_id, user_id, product_id, amount, epoch_us(purchased_at) AS moment_us, epoch_us(updated_at) AS updated FROM purchases
),
current AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated DESC) = 1),
reports AS (
    SELECT d, n, (d + n + 1) * 86400000000 AS moment
    FROM (SELECT DISTINCT moment_us // 86400000000 AS d FROM current WHERE user_id IS NOT NULL), (SELECT unnest([0, 1, 2, 3, 7]) AS n)
    WHERE (d + n + 1) * 86400000000 <= (SELECT max(epoch_us(received_at)) FROM crm_touches)
),
known AS (
    SELECT d, n, moment, v.* FROM reports JOIN versions v ON v.updated < moment
    QUALIFY row_number() OVER (PARTITION BY d, n, purchase_id ORDER BY v.updated DESC) = 1
),
credited AS (
    SELECT d, n, amount FROM known k
    WHERE k.moment_us // 86400000000 = d AND k.user_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM touched t WHERE t.user_id = k.user_id AND t.product_id = k.product_id
        AND t.received < k.moment AND t.moment_us <= k.moment_us AND t.moment_us >= k.moment_us - 604800000000)
),
final AS (
    SELECT moment_us // 86400000000 AS d, sum(amount) AS revenue FROM current c
    WHERE c.user_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM touched t WHERE t.user_id = c.user_id AND t.product_id = c.product_id AND t.moment_us <= c.moment_us AND t.moment_us >= c.moment_us - 604800000000)
    GROUP BY 1
)
SELECT DATE '1970-01-01' + CAST(r.d AS INTEGER) AS purchase_date, r.n AS days_waited, count(c.d) AS lines,
       coalesce(sum(c.amount), 0) AS revenue, coalesce(any_value(f.revenue), 0) AS final_revenue
FROM reports r LEFT JOIN credited c ON c.d = r.d AND c.n = r.n LEFT JOIN final f ON f.d = r.d
GROUP BY r.d, r.n
