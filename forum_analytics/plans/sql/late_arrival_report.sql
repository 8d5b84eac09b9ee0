-- Arrival delays per community and month, from each comment's first fetch.
WITH first_com AS (
    SELECT * FROM post_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on) = 1
)
SELECT subreddit, strftime((DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS comments,
       CAST(count(*) FILTER (WHERE retrieved_on - created_utc > 86400) AS BIGINT) AS late_1d,
       CAST(count(*) FILTER (WHERE retrieved_on - created_utc > 604800) AS BIGINT) AS late_7d,
       CAST(count(*) FILTER (WHERE retrieved_on - created_utc > 2592000) AS BIGINT) AS late_30d,
       CAST(max(retrieved_on - created_utc) AS BIGINT) AS max_delay
FROM first_com GROUP BY 1, 2
