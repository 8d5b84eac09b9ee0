-- Each comment id's latest retrieved version.
SELECT id, link_id, parent_id, author, created_utc, retrieved_on, subreddit, body, score, controversiality FROM post_comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
