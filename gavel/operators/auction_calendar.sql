WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-11-13', DATE '2023-11-27', INTERVAL 1 DAY) AS r(d)),
once AS (SELECT DISTINCT ON (auction_id) CAST(start_date AS DATE) AS starts, CAST(end_date AS DATE) AS ends,
                CAST(expire_date AS DATE) AS expires FROM auctions ORDER BY auction_id)
SELECT day, count(*) FILTER (WHERE starts <= day AND (ends IS NULL OR ends >= day)) AS running,
       count(*) FILTER (WHERE starts = day) AS started, count(*) FILTER (WHERE expires = day) AS expiring
FROM days, once GROUP BY day
