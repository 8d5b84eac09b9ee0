-- Ten most answered submissions of each influential author.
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
), in_top AS (
    SELECT * FROM topical_sub WHERE subreddit IN (SELECT subreddit FROM top3)
), ranked AS (
    SELECT author, row_number() OVER (ORDER BY sum(num_comments) DESC NULLS LAST, author ASC NULLS LAST) AS rnk
    FROM in_top GROUP BY author
), posts AS (
    SELECT s.author, CAST(row_number() OVER (PARTITION BY s.author ORDER BY s.num_comments DESC NULLS LAST, s.id) AS INTEGER) AS post_rank,
           s.id, s.subreddit, s.title, s.num_comments
    FROM in_top s JOIN ranked r ON s.author IS NOT DISTINCT FROM r.author
    WHERE r.rnk BETWEEN 5 AND 14
)
SELECT * FROM posts WHERE post_rank <= 10
