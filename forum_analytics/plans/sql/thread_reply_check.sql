-- Reported reply counts against the comments present per topical submission.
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
), threads AS (
    SELECT link_id, count(*) AS n, count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS a
    FROM cur_com GROUP BY link_id
)
SELECT s.id, s.subreddit, s.num_comments, CAST(coalesce(t.n, 0) AS BIGINT) AS observed_comments,
       CAST(coalesce(t.a, 0) AS BIGINT) AS observed_authors, CAST(s.num_comments - coalesce(t.n, 0) AS BIGINT) AS gap
FROM topical_sub s LEFT JOIN threads t ON t.link_id = 't3_' || s.id
