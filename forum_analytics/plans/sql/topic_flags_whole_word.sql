-- Whole-word, case-insensitive games flags for every topical comment and topic.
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
), topics AS (
    SELECT DISTINCT topic FROM topic_keywords WHERE dictionary = 'games'
)
SELECT c.id, t.topic,
       CAST(CASE WHEN EXISTS (
           SELECT 1 FROM topic_keywords k WHERE k.dictionary = 'games' AND k.topic = t.topic
             AND regexp_matches(c.body, '(?i)(^|[^\p{L}\p{Nd}_])' || regexp_escape(k.keyword) || '([^\p{L}\p{Nd}_]|$)')
       ) THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM topical_com c CROSS JOIN topics t
