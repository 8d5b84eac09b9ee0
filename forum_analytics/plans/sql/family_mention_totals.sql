-- Cleaned topical comments mentioning each creature family, ranked.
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
), tagged AS (
    SELECT s.*, k.topic,
           CASE WHEN EXISTS (SELECT 1 FROM topic_keywords w WHERE w.dictionary = 'families' AND w.topic = k.topic
                             AND contains(lower(s.body), lower(w.keyword))) THEN 1 ELSE 0 END AS m
    FROM clean_com s CROSS JOIN (SELECT DISTINCT topic FROM topic_keywords WHERE dictionary = 'families') k
), totals AS (
    SELECT topic, CAST(sum(m) AS BIGINT) AS comments FROM tagged GROUP BY topic
)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, topic) AS INTEGER) AS rank, topic, comments FROM totals
