-- Community index, score and featured mention flags of labelled comments.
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
), comm AS (
    SELECT subreddit, CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) - 1 AS INTEGER) AS community_index
    FROM labelled GROUP BY subreddit
), lab AS (
    SELECT sentiment, CAST(row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1 AS INTEGER) AS label_index
    FROM labelled GROUP BY sentiment
), f AS (
    SELECT l.id, k.topic, max(CASE WHEN contains(lower(l.body), lower(k.keyword)) THEN 1 ELSE 0 END) AS m
    FROM labelled l CROSS JOIN (SELECT topic, keyword FROM topic_keywords WHERE dictionary = 'featured') k
    GROUP BY 1, 2
)
SELECT l.id, c.community_index, l.score,
       CAST(max(CASE WHEN f.topic = 'zapkit' THEN f.m END) AS INTEGER) AS f_zapkit,
       CAST(max(CASE WHEN f.topic = 'kitsel' THEN f.m END) AS INTEGER) AS f_kitsel,
       CAST(max(CASE WHEN f.topic = 'aethernox' THEN f.m END) AS INTEGER) AS f_aethernox,
       CAST(max(CASE WHEN f.topic = 'mossbun' THEN f.m END) AS INTEGER) AS f_mossbun,
       CAST(max(CASE WHEN f.topic = 'cindrake' THEN f.m END) AS INTEGER) AS f_cindrake,
       CAST(max(CASE WHEN f.topic = 'ember_plus' THEN f.m END) AS INTEGER) AS f_ember_plus,
       b.label_index
FROM labelled l JOIN comm c USING (subreddit) JOIN lab b USING (sentiment) JOIN f ON f.id = l.id
GROUP BY l.id, c.community_index, l.score, b.label_index
