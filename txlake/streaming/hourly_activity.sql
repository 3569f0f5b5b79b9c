SELECT date_trunc('hour', committed_at) AS hour_start, upper(trim(channel, ' ')) AS channel,
       upper(trim(currency, ' ')) AS currency, count(*) AS inserts, sum(amount) AS total_amount
FROM (SELECT DISTINCT * FROM f2_changes WHERE op = 'I')
GROUP BY 1, 2, 3
