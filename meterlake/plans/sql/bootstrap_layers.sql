WITH seed(payment_type, payment_description, is_valid_payment) AS (
    VALUES
        (1, 'Credit card', true), (2, 'Cash', true), (3, 'No charge', false),
        (4, 'Dispute', false), (5, 'Unknown', false), (6, 'Voided trip', false)
)
SELECT * FROM payment_codes ANTI JOIN seed USING (payment_type)
UNION ALL
SELECT * FROM seed
