-- Daily positive ratio of the three most labelled communities, one column per rank.
WITH cur_sub AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_sub AS (
    SELECT * FROM cur_sub
    WHERE (contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glimmon') OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glmn') OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'quillco'))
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
), top3 AS (
    SELECT subreddit, row_number() OVER (ORDER BY count(*) DESC, subreddit) AS rnk
    FROM labelled GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 3
), r AS (
    SELECT (DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS day, rnk, count(*) FILTER (WHERE sentiment = 'positive') AS p,
           count(*) FILTER (WHERE sentiment = 'negative') AS n
    FROM labelled JOIN top3 USING (subreddit) GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE sentiment = 'positive') > 0 AND count(*) FILTER (WHERE sentiment = 'negative') > 0
)
SELECT day, max(CASE WHEN rnk = 1 THEN p / (p + n) END) AS rank1_ratio,
       max(CASE WHEN rnk = 2 THEN p / (p + n) END) AS rank2_ratio,
       max(CASE WHEN rnk = 3 THEN p / (p + n) END) AS rank3_ratio
FROM r GROUP BY day
