-- uses: rates_in_force
WITH dated AS (
    SELECT transaction_id, amount, upper(trim(t.currency, ' ')) AS code,
           (SELECT max(valid_from) FROM rates_in_force r
            WHERE r.currency = upper(trim(t.currency, ' ')) AND r.currency <> 'MXN'
              AND valid_from <= CAST(transaction_date AS DATE)) AS rate_date
    FROM f2_transactions t
),
priced AS (
    SELECT dated.*, CAST(CASE WHEN code = 'MXN' THEN 1 ELSE r.rate END AS DECIMAL(12, 6)) AS rate
    FROM dated LEFT JOIN rates_in_force r ON r.currency = code AND valid_from = rate_date
)
SELECT transaction_id, amount, code AS currency, rate, rate_date,
       CAST(round(amount * rate, 2) AS DECIMAL(24, 2)) AS amount_mxn
FROM priced
