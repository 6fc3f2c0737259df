SELECT * FROM payment_codes
UNION ALL
VALUES (-1, 'Unknown', false)
