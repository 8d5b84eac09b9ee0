-- Authors ranked 5 to 14 by replies in the three largest topical communities.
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
    SELECT subreddit FROM topical_sub GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 3
), per_author AS (
    SELECT author, sum(num_comments) AS replies FROM topical_sub WHERE subreddit IN (SELECT subreddit FROM top3)
    GROUP BY author
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY replies DESC NULLS LAST, author ASC NULLS LAST) AS INTEGER) AS rank,
           author, CAST(replies AS BIGINT) AS replies
    FROM per_author
)
SELECT * FROM ranked WHERE rank BETWEEN 5 AND 14
