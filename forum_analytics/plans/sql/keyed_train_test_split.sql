-- Train or test for every title row, from an MD5 bucket of its id.
WITH cur_sub AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_sub AS (
    SELECT * FROM cur_sub
    WHERE (contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glimmon') OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glmn') OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'quillco'))
      AND subreddit NOT IN ('GlimmonGOFriends', 'GlimmonRaidCall')
), top5 AS (
    SELECT subreddit FROM topical_sub GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 5
), rows AS (
    SELECT id, subreddit AS label, title,
           CASE WHEN ('0x' || substr(md5(id), 1, 8))::BIGINT % 100 < 30 THEN 'test' ELSE 'train' END AS split
    FROM topical_sub WHERE subreddit IN (SELECT subreddit FROM top5)
)
SELECT id, label, split FROM rows
