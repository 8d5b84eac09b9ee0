-- Depth and top comment of every comment, followed down from the tops; what is never reached lies on or below a circle.
WITH RECURSIVE cur_com AS (
    SELECT id, CASE WHEN starts_with(parent_id, 't1_') THEN substr(parent_id, 4) END AS parent FROM post_comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
), tree AS (
    SELECT id, id AS top_id, 1 AS depth FROM cur_com WHERE parent IS NULL OR parent NOT IN (SELECT id FROM cur_com)
    UNION ALL
    SELECT c.id, t.top_id, t.depth + 1 FROM cur_com c JOIN tree t ON c.parent = t.id
)
SELECT id, top_id, depth FROM cur_com LEFT JOIN tree USING (id)
