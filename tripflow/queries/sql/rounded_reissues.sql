-- Republished rows with payment_type as a whole number, halves going to the even one; null if it does not fit.
SELECT *,
       try_cast(
           CASE WHEN payment_type - floor(payment_type) = 0.5 THEN 2 * round(payment_type / 2)
                ELSE round(payment_type) END AS INTEGER
       ) AS whole_payment_type
FROM reissued_trips
