-- Members of each monthly cohort active in later months, per topical community.
WITH cur_sub AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_sub AS (
    SELECT * FROM cur_sub
    WHERE (contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glimmon')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glmn')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'quillco'))
      AND subreddit NOT IN ('GlimmonGOFriends', 'GlimmonRaidCall')
), cur_com AS (
    SELECT * FROM post_comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_com AS (
    SELECT * FROM cur_com WHERE subreddit IN (SELECT subreddit FROM topical_sub)
), acts AS (
    SELECT DISTINCT subreddit, author, year(t) * 12 + month(t) - 1 AS m FROM (
        SELECT subreddit, author, make_timestamp(created_utc * 1000000) AS t FROM topical_sub
        UNION ALL SELECT subreddit, author, make_timestamp(created_utc * 1000000) FROM topical_com)
    WHERE author NOT IN ('[deleted]', 'AutoModerator')
), firsts AS (
    SELECT subreddit, author, min(m) AS c FROM acts GROUP BY 1, 2
), cohorts AS (
    SELECT subreddit, c, count(*) AS members FROM firsts GROUP BY 1, 2
), grid AS (
    SELECT subreddit, c, members, unnest(range(0, (SELECT max(m) FROM acts) - c + 1)) AS later FROM cohorts
), active AS (
    SELECT subreddit, c, m - c AS later, count(*) AS active FROM acts JOIN firsts USING (subreddit, author) GROUP BY 1, 2, 3
)
SELECT subreddit, printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort, CAST(later AS INTEGER) AS months_later, members,
       coalesce(active, 0) AS active, coalesce(active, 0) / members AS retention
FROM grid LEFT JOIN active USING (subreddit, c, later)
