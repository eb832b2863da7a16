SELECT run_no, delivery_id, min(arrival) AS first_at,
       if(count(*) = 3, max(arrival), NULL) AS ready_at,
       concat_ws(',', if(bool_or(feed = 'installments'), NULL, 'installments'),
                 if(bool_or(feed = 'payments'), NULL, 'payments'),
                 if(bool_or(feed = 'statements'), NULL, 'statements')) AS missing_feeds,
       sum(files - 1)::BIGINT AS extra_files,
       CASE WHEN ready_at IS NULL THEN 'incomplete'
            WHEN ready_at > first_at + INTERVAL 12 HOURS THEN 'slow' ELSE 'ready' END AS status
FROM (SELECT run_no, delivery_id, feed, min(received_at) AS arrival, count(*) AS files
      FROM feed_files
      WHERE feed IN ('installments', 'payments', 'statements')
      GROUP BY ALL)
GROUP BY run_no, delivery_id
