-- Null cells of the checked columns, one row each.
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
), clean_com AS (
    SELECT * FROM topical_com WHERE body IS NOT NULL
)
SELECT 'comments' AS table_name, id, c AS column_name FROM (
    SELECT id, author IS NULL AS author, created_utc IS NULL AS created_utc, subreddit IS NULL AS subreddit,
           body IS NULL AS body, score IS NULL AS score FROM topical_com
) UNPIVOT (v FOR c IN (author, created_utc, subreddit, body, score)) WHERE v
UNION ALL
SELECT 'submissions', id, c FROM (
    SELECT id, author IS NULL AS author, created_utc IS NULL AS created_utc, subreddit IS NULL AS subreddit,
           selftext IS NULL AS selftext, title IS NULL AS title, num_comments IS NULL AS num_comments FROM topical_sub
) UNPIVOT (v FOR c IN (author, created_utc, subreddit, selftext, title, num_comments)) WHERE v
