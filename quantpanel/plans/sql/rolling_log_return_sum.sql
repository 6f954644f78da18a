-- Per asset, the sum of log returns over its latest 230 rows.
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
), lr AS (
  SELECT date, barrid, CASE WHEN "return" / 100 > -1 THEN ln(1 + "return" / 100) END AS x FROM panel
)
SELECT date, barrid, CASE WHEN count(x) OVER w = 230 AND row_number() OVER (PARTITION BY barrid ORDER BY date) >= 230
  THEN sum(x) OVER w END AS log_return_sum
FROM lr WINDOW w AS (PARTITION BY barrid ORDER BY date ROWS BETWEEN 229 PRECEDING AND CURRENT ROW)
