-- The risk class of each pair of arrears that occurs, with and without the never pay flag.
-- uses: latest_state
SELECT (never_pay, dpd, latest_dpd) AS facts,
       CASE WHEN never_pay = 'Si' THEN if(since < 1, 'Nunca pago - Recuperado', 'Nunca pago')
            WHEN dpd > 0 AND since = 0 THEN 'Recuperado'
            WHEN dpd > 0 THEN if(since < dpd, 'Pagó después del FPD', 'En riesgo')
            WHEN dpd = 0 AND since >= 0 THEN if(since > 0, 'En Riesgo - No marcó FPD', 'Estable')
            ELSE 'Revisar' END AS class_name
FROM (
    SELECT DISTINCT unnest(['Si', 'No']) AS never_pay, dpd, latest_dpd,
           coalesce(latest_dpd, 0) AS since
    FROM latest_state
)
