-- Null counts of the checked columns before and after dropping comments without a body.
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
SELECT 'submissions' AS table_name, c AS column_name, st AS stage, CAST(v AS BIGINT) AS missing FROM (
    SELECT * FROM (SELECT
        count(*) FILTER (WHERE author IS NULL) AS author, count(*) FILTER (WHERE created_utc IS NULL) AS created_utc,
        count(*) FILTER (WHERE subreddit IS NULL) AS subreddit, count(*) FILTER (WHERE selftext IS NULL) AS selftext,
        count(*) FILTER (WHERE title IS NULL) AS title, count(*) FILTER (WHERE num_comments IS NULL) AS num_comments
        FROM topical_sub) UNPIVOT (v FOR c IN (author, created_utc, subreddit, selftext, title, num_comments))
) CROSS JOIN (VALUES ('raw'), ('clean')) s(st)
UNION ALL
SELECT 'comments', c, 'raw', CAST(v AS BIGINT) FROM (SELECT
        count(*) FILTER (WHERE author IS NULL) AS author, count(*) FILTER (WHERE created_utc IS NULL) AS created_utc,
        count(*) FILTER (WHERE subreddit IS NULL) AS subreddit, count(*) FILTER (WHERE body IS NULL) AS body,
        count(*) FILTER (WHERE score IS NULL) AS score FROM topical_com)
    UNPIVOT (v FOR c IN (author, created_utc, subreddit, body, score))
UNION ALL
SELECT 'comments', c, 'clean', CAST(v AS BIGINT) FROM (SELECT
        count(*) FILTER (WHERE author IS NULL) AS author, count(*) FILTER (WHERE created_utc IS NULL) AS created_utc,
        count(*) FILTER (WHERE subreddit IS NULL) AS subreddit, count(*) FILTER (WHERE body IS NULL) AS body,
        count(*) FILTER (WHERE score IS NULL) AS score FROM clean_com)
    UNPIVOT (v FOR c IN (author, created_utc, subreddit, body, score))
