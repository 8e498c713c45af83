-- Valid quotes per fetch, last per day and currency.
WITH b AS (
  SELECT batch_id, base_currency AS target_currency,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[*]') AS JSON[]) END AS els
  FROM fx_batches
), e AS (
  SELECT batch_id, target_currency, unnest(els) AS el, unnest(range(len(els))) AS position
  FROM b WHERE els IS NOT NULL
), quote_rows AS (
  SELECT batch_id, CAST(position AS BIGINT) AS position, el ->> 'date' AS date, el ->> 'quote' AS quote,
         (CASE WHEN regexp_full_match((el ->> 'rate'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim((el ->> 'rate')) AS DOUBLE) END) AS rate, target_currency
  FROM e
), batch_quotes AS (
  SELECT batch_id, CAST(date AS DATE) AS date, quote AS base_currency, target_currency, rate
  FROM quote_rows
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    AND quote IS NOT NULL AND quote <> '' AND rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, date, quote ORDER BY position DESC) = 1
), merge_source AS (
  SELECT batch_id, date, base_currency, target_currency, rate FROM batch_quotes WHERE base_currency <> target_currency
  UNION ALL
  SELECT DISTINCT batch_id, date, target_currency, target_currency, 1.0 FROM batch_quotes
)
SELECT * FROM batch_quotes
