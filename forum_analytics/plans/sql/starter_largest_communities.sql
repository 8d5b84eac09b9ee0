-- Ten communities with the most distinct submissions in the raw archive.
WITH cur_sub AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_sub AS (
    SELECT * FROM cur_sub
    WHERE (contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glimmon')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glmn')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'quillco'))
      AND subreddit NOT IN ('GlimmonGOFriends', 'GlimmonRaidCall')
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) AS INTEGER) AS rank, subreddit,
       CAST(count(*) AS BIGINT) AS submissions
FROM cur_sub GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 10
