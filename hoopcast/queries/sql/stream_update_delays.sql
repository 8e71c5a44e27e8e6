WITH messages AS (
    SELECT DISTINCT update_id, is_void, issued_at::DATE AS issue_date,
           (epoch_us(received_at) - epoch_us(issued_at)) / 1e6 AS delay
    FROM game_updates
)
SELECT issue_date, count(*) AS messages, count(*) FILTER (is_void) AS voids,
       count(*) FILTER (delay > 3600) AS late_messages, max(delay) AS max_delay_seconds
FROM messages
GROUP BY issue_date
