-- Users with messages or purchases but without an account are erased.
WITH gone AS (
    SELECT user_id FROM crm_touches WHERE user_id IS NOT NULL UNION SELECT user_id FROM purchases WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id FROM shoppers
)
SELECT 'shoppers' AS table_name, count(*) AS rows_before, 0 AS deleted, 0 AS anonymised, count(*) AS rows_after FROM shoppers
UNION ALL
SELECT 'crm_touches', count(*), count(*) FILTER (user_id IN (FROM gone)), 0, count(*) FILTER (user_id IS NULL OR user_id NOT IN (FROM gone)) FROM crm_touches
UNION ALL
SELECT 'purchases', count(*), 0, count(*) FILTER (user_id IN (FROM gone)), count(*) FROM purchases
