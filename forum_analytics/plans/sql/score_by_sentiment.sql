-- Total and mean score per label.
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
), labelled AS (
    SELECT c.*, l.sentiment FROM clean_com c JOIN comment_labels l ON c.id = l.comment_id
    WHERE l.sentiment IN ('positive', 'negative', 'neutral')
)
SELECT sentiment, CAST(count(*) AS BIGINT) AS comments, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
       CASE WHEN count(score) > 0 THEN coalesce(sum(score), 0) / count(score) END AS mean_score
FROM labelled GROUP BY sentiment
