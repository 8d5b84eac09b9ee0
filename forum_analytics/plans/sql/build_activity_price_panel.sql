-- Daily activity of the three largest topical communities and the filled share price.
WITH cur_sub AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), topical_sub AS (
    SELECT * FROM cur_sub
    WHERE (contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glimmon') OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'glmn') OR contains(translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'quillco'))
      AND subreddit NOT IN ('GlimmonGOFriends', 'GlimmonRaidCall')
), top3 AS (
    SELECT subreddit, row_number() OVER (ORDER BY count(*) DESC, subreddit) AS rnk
    FROM topical_sub GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 3
), cal AS (
    SELECT CAST(d AS DATE) AS day, row_number() OVER (ORDER BY d) AS pos
    FROM range(DATE '2021-01-01', DATE '2022-09-01', INTERVAL 1 DAY) t(d)
), act AS (
    SELECT (DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS day,
           sum(CASE WHEN rnk = 1 THEN coalesce(num_comments, 0) END) AS a1,
           sum(CASE WHEN rnk = 2 THEN coalesce(num_comments, 0) END) AS a2,
           sum(CASE WHEN rnk = 3 THEN coalesce(num_comments, 0) END) AS a3
    FROM topical_sub JOIN top3 USING (subreddit) GROUP BY 1
), raw AS (
    SELECT c.day, c.pos, CAST(coalesce(a.a1, 0) AS BIGINT) AS act1, CAST(coalesce(a.a2, 0) AS BIGINT) AS act2,
           CAST(coalesce(a.a3, 0) AS BIGINT) AS act3, p.close, CAST(p.volume AS DOUBLE) AS volume
    FROM cal c LEFT JOIN act a USING (day)
    LEFT JOIN (SELECT trade_date AS day, close, volume FROM daily_prices WHERE ticker = 'GLMX-A') p USING (day)
), edges AS (
    SELECT *,
        last_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER w_up AS ci0,
        last_value(close IGNORE NULLS) OVER w_up AS cv0,
        first_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER w_down AS ci1,
        first_value(close IGNORE NULLS) OVER w_down AS cv1,
        last_value(CASE WHEN volume IS NOT NULL THEN pos END IGNORE NULLS) OVER w_up AS vi0,
        last_value(volume IGNORE NULLS) OVER w_up AS vv0,
        first_value(CASE WHEN volume IS NOT NULL THEN pos END IGNORE NULLS) OVER w_down AS vi1,
        first_value(volume IGNORE NULLS) OVER w_down AS vv1
    FROM raw
    WINDOW w_up AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_down AS (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), panel AS (
    SELECT day, pos, act1, act2, act3,
        CASE WHEN close IS NOT NULL THEN close WHEN ci0 IS NOT NULL AND ci1 IS NOT NULL
             THEN cv0 + (cv1 - cv0) * (pos - ci0) / (ci1 - ci0) WHEN ci0 IS NULL THEN cv1 ELSE cv0 END AS close,
        CASE WHEN volume IS NOT NULL THEN volume WHEN vi0 IS NOT NULL AND vi1 IS NOT NULL
             THEN vv0 + (vv1 - vv0) * (pos - vi0) / (vi1 - vi0) WHEN vi0 IS NULL THEN vv1 ELSE vv0 END AS volume
    FROM edges
)
SELECT day, act1, act2, act3, close, volume FROM panel
