-- uses: base_rows
WITH weighted AS (
    SELECT *, (abs(coalesce(original_amount, 0)) * 100)::HUGEINT AS cents,
           CASE WHEN max(rate) OVER (PARTITION BY record_id) > 0
                THEN (greatest(rate, 0) * 10000)::HUGEINT ELSE 1 END AS weight
    FROM base_rows),
quotas AS (
    SELECT *, cents * weight // sum(weight) OVER siblings AS whole,
           cents * weight % sum(weight) OVER siblings AS remainder
    FROM weighted
    WINDOW siblings AS (PARTITION BY record_id)),
handed_out AS (
    SELECT *, row_number() OVER (siblings ORDER BY remainder DESC, entry_pos)
              <= cents - sum(whole) OVER siblings AS gets_cent
    FROM quotas
    WINDOW siblings AS (PARTITION BY record_id))
SELECT record_id, entry_pos,
       ((whole + gets_cent::INT)::BIGINT * if(original_amount < 0, -0.01, 0.01))::DECIMAL(13, 2)
           AS allocated,
       round(coalesce(original_amount::DECIMAL(20, 2) * rate * 0.01, 0), 2)::DECIMAL(23, 2)
           AS plain_share,
       (allocated - plain_share)::DECIMAL(23, 2) AS adjustment
FROM handed_out
