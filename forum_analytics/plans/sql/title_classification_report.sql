-- Per-class precision, recall, F1 and support of naive Bayes, with accuracy and averages.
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
), terms AS (
    SELECT id, label, split, unnest(list_filter(string_split_regex(lower(title), '[^A-Za-z0-9_]'),
           lambda x: x <> '' AND x NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the'))) AS term
    FROM rows
), doc_terms AS (
    SELECT id, label, split, term, count(*) AS x FROM terms GROUP BY 1, 2, 3, 4
), stats AS (
    SELECT term, count(*) AS df, sum(x) AS total FROM doc_terms WHERE split = 'train' GROUP BY term
), vocab AS (
    SELECT term FROM stats WHERE df >= 5 ORDER BY total DESC, term LIMIT 10000
), classes AS (
    SELECT label, row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS label_index,
           count(*) / (SELECT count(*) FROM rows WHERE split = 'train') AS prior
    FROM rows WHERE split = 'train' GROUP BY label
), n_ct AS (
    SELECT d.label, d.term, sum(d.x) AS n FROM doc_terms d JOIN vocab USING (term) WHERE split = 'train' GROUP BY 1, 2
), n_c AS (
    SELECT c.label, coalesce(sum(n.n), 0) AS n FROM classes c LEFT JOIN n_ct n USING (label) GROUP BY 1
), test_terms AS (
    SELECT d.id, d.term, d.x FROM doc_terms d JOIN vocab USING (term) WHERE split = 'test'
), scores AS (
    SELECT r.id, r.label, c.label AS candidate, c.label_index,
           ln(c.prior) + coalesce((SELECT sum(t.x * ln((coalesce(k.n, 0) + 1.0) /
                                   (nc.n + (SELECT count(*) FROM vocab))))
                                   FROM test_terms t LEFT JOIN n_ct k ON k.term = t.term AND k.label = c.label
                                   WHERE t.id = r.id), 0) AS score
    FROM rows r CROSS JOIN classes c JOIN n_c nc ON nc.label = c.label
    WHERE r.split = 'test'
), predictions AS (
    SELECT id, label, arg_max(candidate, [score, -label_index]) AS predicted FROM scores GROUP BY id, label
), per_class AS (
    SELECT c.label AS row_name, c.label_index,
           count(*) FILTER (WHERE p.label = c.label AND p.predicted = c.label) AS tp,
           count(*) FILTER (WHERE p.predicted = c.label) AS pp,
           count(*) FILTER (WHERE p.label = c.label) AS ap
    FROM classes c CROSS JOIN predictions p GROUP BY 1, 2
), scored AS (
    SELECT row_name, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
           CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS recall, ap AS support
    FROM per_class
), f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM scored
), n AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE label = predicted) AS correct FROM predictions
)
SELECT row_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'accuracy', correct / n, correct / n, correct / n, CAST(n AS BIGINT) FROM n
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST((SELECT n FROM n) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / (SELECT n FROM n), sum(recall * support) / (SELECT n FROM n),
       sum(f1 * support) / (SELECT n FROM n), CAST((SELECT n FROM n) AS BIGINT) FROM f
