-- Periods of consecutive rows under one normalised ticker per asset.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, barrid ORDER BY loaded_at DESC) AS rn FROM asset_days
  ) WHERE rn = 1
), panel AS (
  SELECT date, barrid, ticker,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
    CASE WHEN isnan("return") THEN NULL ELSE "return" END AS "return",
    CASE WHEN isnan(specific_risk) THEN NULL ELSE specific_risk END AS specific_risk,
    CASE WHEN isnan(predicted_beta) THEN NULL ELSE predicted_beta END AS predicted_beta,
    CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
    in_universe, loaded_at
  FROM latest
), fwd AS (
  SELECT *, lead(date) OVER (PARTITION BY barrid ORDER BY date) AS next_date,
         lead("return") OVER (PARTITION BY barrid ORDER BY date) / 100 AS next_return
  FROM panel
), t AS (
  SELECT date, barrid, upper(trim(ticker)) AS ticker FROM panel WHERE ticker IS NOT NULL
), g AS (
  SELECT *, sum(CASE WHEN ticker IS DISTINCT FROM prev THEN 1 ELSE 0 END) OVER (PARTITION BY barrid ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM (SELECT *, lag(ticker) OVER (PARTITION BY barrid ORDER BY date) AS prev FROM t)
)
SELECT barrid, min(date) AS first_date, any_value(ticker) AS ticker, max(date) AS last_date, count(*) AS n_rows
FROM g GROUP BY barrid, period
