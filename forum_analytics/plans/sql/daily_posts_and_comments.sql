-- New submissions and comments per UTC day and topical community.
WITH cur_sub AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_sub AS (
    SELECT * FROM cur_sub
    WHERE (contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glimmon')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glmn')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'quillco'))
      AND subreddit NOT IN ('GlimmonGOFriends', 'GlimmonRaidCall')
), cur_com AS (
    SELECT * FROM post_comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_com AS (
    SELECT * FROM cur_com WHERE subreddit IN (SELECT subreddit FROM topical_sub)
), s AS (
    SELECT DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day, subreddit, count(*) AS submissions
    FROM topical_sub GROUP BY 1, 2
), c AS (
    SELECT DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day, subreddit, count(*) AS comments
    FROM topical_com GROUP BY 1, 2
)
SELECT day, subreddit, submissions, comments, coalesce(submissions, 0) + coalesce(comments, 0) AS total
FROM s FULL JOIN c USING (day, subreddit)
