-- Silver customers: blank emails become null, then the first landed row per customer_id.
WITH c AS (SELECT *, row_number() OVER () AS _rn FROM customers)
SELECT customer_id, first_name, last_name,
       CASE WHEN regexp_full_match(email, '[\s\pZ]*') THEN NULL ELSE email END AS email,
       country, gdpr_optin
FROM c
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _rn) = 1
