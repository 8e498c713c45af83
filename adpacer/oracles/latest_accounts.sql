-- Current state of each account: its rows on the newest load day.
SELECT customer_id,
       customer_descriptive_name AS account_name,
       customer_currency_code AS currency_code,
       source_suffix AS manager_id,
       load_date
FROM accounts
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC, source_suffix) = 1
