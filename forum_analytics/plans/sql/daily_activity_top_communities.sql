-- Daily replies of the three largest topical communities, one column per rank.
WITH cur_sub AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_sub AS (
    SELECT * FROM cur_sub
    WHERE (contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glimmon')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glmn')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'quillco'))
      AND subreddit NOT IN ('GlimmonGOFriends', 'GlimmonRaidCall')
), top3 AS (
    SELECT subreddit, row_number() OVER (ORDER BY count(*) DESC, subreddit) AS rnk
    FROM topical_sub GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 3
)
SELECT (DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS day,
       CAST(sum(CASE WHEN rnk = 1 THEN coalesce(num_comments, 0) END) AS BIGINT) AS rank1_replies,
       CAST(sum(CASE WHEN rnk = 2 THEN coalesce(num_comments, 0) END) AS BIGINT) AS rank2_replies,
       CAST(sum(CASE WHEN rnk = 3 THEN coalesce(num_comments, 0) END) AS BIGINT) AS rank3_replies
FROM topical_sub JOIN top3 USING (subreddit)
GROUP BY 1
