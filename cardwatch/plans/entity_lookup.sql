-- Clean rows of account user_13.
SELECT transaction_id, user_id, merchant_id, amount, currency, location, latitude, longitude,
       event_time
FROM ({{clean_transactions}})
WHERE user_id = 'user_13'
