-- Daily market, size and low-minus-high beta returns from the universe panel.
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
), base AS (
  SELECT date, barrid, "return" / 100 AS r, market_cap, predicted_beta FROM panel WHERE in_universe AND "return" IS NOT NULL
), med AS (
  SELECT date, market_cap AS m FROM (
    SELECT date, market_cap, row_number() OVER (PARTITION BY date ORDER BY market_cap) AS k,
           count(*) OVER (PARTITION BY date) AS c
    FROM base WHERE market_cap IS NOT NULL) WHERE k = (c + 1) // 2
)
SELECT b.date, avg(r) AS mkt,
  avg(CASE WHEN market_cap <= m THEN r END) - avg(CASE WHEN market_cap > m THEN r END) AS smb,
  avg(CASE WHEN predicted_beta < 1 THEN r END) - avg(CASE WHEN predicted_beta >= 1 THEN r END) AS bab
FROM base b LEFT JOIN med USING (date) GROUP BY b.date
