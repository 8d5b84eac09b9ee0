-- Closing prices and volumes filled per ticker by row position; trailing gaps stay.
WITH p AS (
    SELECT ticker, trade_date, close, CAST(volume AS DOUBLE) AS volume,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS pos FROM daily_prices
), e AS (
    SELECT *,
        last_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER w_up AS ci0,
        last_value(close IGNORE NULLS) OVER w_up AS cv0,
        first_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER w_down AS ci1,
        first_value(close IGNORE NULLS) OVER w_down AS cv1,
        last_value(CASE WHEN volume IS NOT NULL THEN pos END IGNORE NULLS) OVER w_up AS vi0,
        last_value(volume IGNORE NULLS) OVER w_up AS vv0,
        first_value(CASE WHEN volume IS NOT NULL THEN pos END IGNORE NULLS) OVER w_down AS vi1,
        first_value(volume IGNORE NULLS) OVER w_down AS vv1
    FROM p
    WINDOW w_up AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_down AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT ticker, trade_date,
    CASE WHEN close IS NOT NULL THEN close WHEN ci0 IS NOT NULL AND ci1 IS NOT NULL
         THEN cv0 + (cv1 - cv0) * (pos - ci0) / (ci1 - ci0) WHEN ci0 IS NULL THEN cv1 END AS close,
    CASE WHEN volume IS NOT NULL THEN volume WHEN vi0 IS NOT NULL AND vi1 IS NOT NULL
         THEN vv0 + (vv1 - vv0) * (pos - vi0) / (vi1 - vi0) WHEN vi0 IS NULL THEN vv1 END AS volume
FROM e
