-- Labelled comments mentioning each featured creature, per label.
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
), tagged AS (
    SELECT s.*, k.topic,
           CASE WHEN EXISTS (SELECT 1 FROM topic_keywords w WHERE w.dictionary = 'featured' AND w.topic = k.topic
                             AND contains(lower(s.body), lower(w.keyword))) THEN 1 ELSE 0 END AS m
    FROM labelled s CROSS JOIN (SELECT DISTINCT topic FROM topic_keywords WHERE dictionary = 'featured') k
), grid AS (
    SELECT DISTINCT topic, s.sentiment FROM topic_keywords
    CROSS JOIN (VALUES ('positive'), ('negative'), ('neutral')) s(sentiment) WHERE dictionary = 'featured'
)
SELECT g.topic, g.sentiment, CAST(coalesce(sum(t.m), 0) AS BIGINT) AS comments
FROM grid g LEFT JOIN tagged t ON t.topic = g.topic AND t.sentiment = g.sentiment
GROUP BY 1, 2
