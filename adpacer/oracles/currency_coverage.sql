-- Account currencies and their latest EUR rate.
WITH accts AS (
  SELECT customer_id, customer_descriptive_name AS account_name, customer_currency_code AS currency_code,
         source_suffix AS manager_id
  FROM accounts
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC, source_suffix) = 1
), r AS (
  SELECT base_currency, date, rate FROM fx_rates WHERE target_currency = 'EUR'
  QUALIFY row_number() OVER (PARTITION BY base_currency ORDER BY date DESC) = 1
), n AS (SELECT currency_code, count(*) AS accounts FROM accts GROUP BY currency_code)
SELECT n.currency_code, n.accounts, r.date AS rate_date, r.rate, (r.rate IS NOT NULL AND r.rate <> 0) AS usable
FROM n LEFT JOIN r ON r.base_currency = n.currency_code
