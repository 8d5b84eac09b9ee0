-- Topical submissions per day whose title mentions each game.
WITH cur_sub AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_sub AS (
    SELECT * FROM cur_sub
    WHERE (contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glimmon') OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glmn') OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'quillco'))
      AND subreddit NOT IN ('GlimmonGOFriends', 'GlimmonRaidCall')
), tagged AS (
    SELECT s.*, k.topic,
           CASE WHEN EXISTS (SELECT 1 FROM topic_keywords w WHERE w.dictionary = 'games' AND w.topic = k.topic
                             AND contains(lower(s.title), lower(w.keyword))) THEN 1 ELSE 0 END AS m
    FROM topical_sub s CROSS JOIN (SELECT DISTINCT topic FROM topic_keywords WHERE dictionary = 'games') k
)
SELECT (DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS day, topic, CAST(sum(m) AS BIGINT) AS submissions FROM tagged GROUP BY 1, 2
