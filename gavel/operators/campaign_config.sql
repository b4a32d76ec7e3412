SELECT * FROM (
  SELECT threshold_id, CAST(min_increase AS DECIMAL(19,4)) AS min_increase, max_price_ratio,
         min_start_date, max_expire_date, false AS is_default FROM threshold
  UNION ALL
  SELECT NULL, CAST(0.05 AS DECIMAL(19,4)), CAST(1.0 AS DOUBLE), TIMESTAMPTZ '2023-11-13 00:00:00+00',
         TIMESTAMPTZ '2023-11-26 23:59:59+00', true)
ORDER BY is_default, threshold_id DESC NULLS LAST LIMIT 1
