WITH once AS (SELECT DISTINCT ON (seq) * FROM commands ORDER BY seq),
norm AS (SELECT *, lower(regexp_replace(kind, '^[ \t]+|[ \t]+$', '', 'g')) AS nk FROM once)
SELECT seq, kind,
       CASE WHEN kind IS NULL OR nk NOT IN ('add', 'bid', 'cancel', 'history', 'close') THEN 'unknown_kind'
            ELSE 'missing_field' END AS reason
FROM norm
WHERE kind IS NULL OR nk NOT IN ('add', 'bid', 'cancel', 'history', 'close')
   OR (nk IN ('add', 'bid', 'cancel') AND product_id IS NULL)
   OR (nk = 'bid' AND customer_id IS NULL)
   OR (nk = 'history' AND (customer_id IS NULL OR start_time IS NULL OR end_time IS NULL))
