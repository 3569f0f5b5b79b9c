WITH once AS (
    SELECT change_seq, transaction_id, committed_at, captured_at, count(*) AS copies,
           (epoch_us(captured_at) - epoch_us(committed_at)) / 1e6 AS lag
    FROM f2_changes GROUP BY 1, 2, 3, 4
),
compared AS (
    SELECT *, EXISTS (SELECT 1 FROM once later WHERE later.transaction_id = once.transaction_id
                      AND later.change_seq > once.change_seq AND later.captured_at < once.captured_at) AS overtaken
    FROM once
)
SELECT CAST(committed_at AS DATE) AS commit_date, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS changes,
       count(*) FILTER (lag > 3600) AS late_changes, count(*) FILTER (overtaken) AS overtaken_changes,
       median(lag) AS median_lag_s, max(lag) AS max_lag_s
FROM compared
GROUP BY 1
