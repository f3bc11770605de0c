SELECT date_trunc('hour', changed_at) AS hour_start, change_kind,
       count(*) AS change_count, count(DISTINCT idepisode) AS entry_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM library_changes)
GROUP BY ALL
