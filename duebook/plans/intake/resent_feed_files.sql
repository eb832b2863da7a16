SELECT file_id, run_no, delivery_id, feed, first(file_id) OVER copies AS first_file_id,
       first((run_no, delivery_id)) OVER copies = (run_no, delivery_id) AS same_delivery
FROM feed_files
WINDOW copies AS (PARTITION BY feed, body ORDER BY received_at, file_id)
QUALIFY file_id <> first_file_id
