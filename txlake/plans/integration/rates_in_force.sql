SELECT upper(trim(currency, ' ')) AS currency, valid_from, arg_max(rate, rate_id) AS rate
FROM fx_rates
GROUP BY 1, 2
