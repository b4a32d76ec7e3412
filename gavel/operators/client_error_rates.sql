WITH once AS (SELECT DISTINCT ON (seq) * FROM commands ORDER BY seq),
norm AS (SELECT *, lower(regexp_replace(kind, '^[ \t]+|[ \t]+$', '', 'g')) AS nk FROM once),
r AS (SELECT client,
        CASE WHEN kind IS NULL OR nk NOT IN ('add', 'bid', 'cancel', 'history', 'close') THEN 'unknown_kind'
             WHEN (nk IN ('add', 'bid', 'cancel') AND product_id IS NULL)
               OR (nk = 'bid' AND customer_id IS NULL)
               OR (nk = 'history' AND (customer_id IS NULL OR start_time IS NULL OR end_time IS NULL))
             THEN 'missing_field' END AS reason
      FROM norm)
SELECT client, count(*) AS calls, count(reason) AS rejected,
       count(*) FILTER (WHERE reason = 'unknown_kind') AS unknown_kind,
       count(*) FILTER (WHERE reason = 'missing_field') AS missing_field,
       count(reason) / count(*)::DOUBLE AS reject_share
FROM r GROUP BY client
