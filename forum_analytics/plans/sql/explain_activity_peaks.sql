-- Title words that set the three busiest days apart.
WITH cur_sub AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_sub AS (
    SELECT * FROM cur_sub
    WHERE (contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glimmon')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glmn')
        OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'quillco'))
      AND subreddit NOT IN ('GlimmonGOFriends', 'GlimmonRaidCall')
), posts AS (
    SELECT id, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day, coalesce(num_comments, 0) AS replies, title
    FROM topical_sub WHERE subreddit IN (SELECT subreddit FROM topical_sub GROUP BY 1 ORDER BY count(*) DESC, subreddit LIMIT 3)
), days AS (
    SELECT day, sum(replies) AS replies, count(*) AS d, row_number() OVER (ORDER BY sum(replies) DESC, day) AS peak
    FROM posts GROUP BY day QUALIFY peak <= 3
), words AS (
    SELECT DISTINCT id, day, unnest(regexp_split_to_array(lower(title), '[^a-z0-9_]')) AS word FROM posts
), held AS (
    SELECT word, count(*) AS w FROM words
    WHERE word NOT IN ('', 'http', 'https', 'amp', 'rt', 't', 'c', 'the') GROUP BY word
), scored AS (
    SELECT peak, day, replies, word, count(*) AS titles, any_value(w) AS w, any_value(d) AS d, (SELECT count(*) FROM posts) AS n
    FROM words JOIN days USING (day) JOIN held USING (word) GROUP BY ALL
)
SELECT CAST(peak AS INTEGER) AS peak, day, CAST(replies AS BIGINT) AS replies,
       CAST(row_number() OVER (PARTITION BY peak ORDER BY titles * n - w * d DESC, word) AS INTEGER) AS rank,
       word, titles, titles - w * d / n AS excess
FROM scored QUALIFY rank <= 10
