-- Share of each sentiment label among labelled topical comments.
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
), counts AS (
    SELECT s.sentiment, CAST(count(l.id) AS BIGINT) AS comments
    FROM (VALUES ('positive'), ('negative'), ('neutral')) s(sentiment) LEFT JOIN labelled l USING (sentiment)
    GROUP BY s.sentiment
)
SELECT sentiment, comments, round_even(100.0 * comments / nullif(sum(comments) OVER (), 0), 3) AS percent FROM counts
