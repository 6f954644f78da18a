-- Per date: panel size, universe size, universe mean return and market value.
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
)
SELECT date, count(*) AS n_assets, count(CASE WHEN in_universe THEN 1 END) AS n_universe,
  avg(CASE WHEN in_universe THEN "return" / 100 END) AS ew_return,
  sum(CASE WHEN in_universe THEN market_cap END) AS total_market_cap
FROM panel GROUP BY date
