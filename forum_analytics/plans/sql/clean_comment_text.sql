-- Comment bodies with URLs, clitics and separators removed and whitespace collapsed.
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
)
SELECT id, regexp_replace(translate(
           regexp_replace(regexp_replace(body, '(?:https?://|www\.)[A-Za-z0-9-]+\.\S{2,}', '', 'g'),
                          '''(?:s|ll|ve|m|re)([^\p{L}\p{Nd}_]|$)', '\1', 'g'),
           chr(9) || chr(10) || chr(13) || '*@-/', '       '), '[ \t\n\r\f\v]+', ' ', 'g') AS body_clean
FROM clean_com
