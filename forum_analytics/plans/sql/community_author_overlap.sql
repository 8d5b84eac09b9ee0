-- Shared authors of each pair of the ten largest topical communities.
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
), top10 AS (
    SELECT subreddit FROM topical_sub GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 10
), active AS (
    SELECT DISTINCT subreddit, author FROM (
        SELECT subreddit, author FROM topical_sub UNION ALL SELECT subreddit, author FROM cur_com
    ) WHERE subreddit IN (SELECT subreddit FROM top10)
      AND author IS NOT NULL AND author NOT IN ('[deleted]', 'AutoModerator')
)
SELECT a.subreddit AS community_a, b.subreddit AS community_b,
       CAST((SELECT count(*) FROM active x JOIN active y ON x.author = y.author
             WHERE x.subreddit = a.subreddit AND y.subreddit = b.subreddit) AS BIGINT) AS shared_authors
FROM top10 a JOIN top10 b ON a.subreddit < b.subreddit
