-- Per-series performance of ten alpha deciles and their spread.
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
), assets AS (
  SELECT * FROM fwd WHERE date BETWEEN DATE '1996-01-01' AND DATE '2024-12-31' AND in_universe
), screened AS (
  SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY barrid ORDER BY date) AS prev_price FROM assets)
  WHERE prev_price > 5
), dec AS (
  SELECT date, barrid, ticker, price, "return" / 100 AS "return", specific_risk / 100 AS specific_risk,
         predicted_beta, next_return,
         CASE WHEN "return" / 100 > -1 THEN ln(1 + "return" / 100) END AS lr
  FROM screened
), win AS (
  SELECT *, sum(lr) OVER w AS s, count(lr) OVER w AS c,
         row_number() OVER (PARTITION BY barrid ORDER BY date) AS rn
  FROM dec WINDOW w AS (PARTITION BY barrid ORDER BY date ROWS BETWEEN 251 PRECEDING AND 22 PRECEDING)
), sig AS (
  SELECT *, CASE WHEN rn >= 252 AND c = 230 THEN s END AS signal FROM win
), scored AS (
  SELECT *, CASE WHEN stddev_samp(signal) OVER (PARTITION BY date) > 0
      THEN (signal - avg(signal) OVER (PARTITION BY date)) / stddev_samp(signal) OVER (PARTITION BY date) END AS score
  FROM sig
), signal AS (
  SELECT date, barrid, ticker, price, "return", specific_risk, predicted_beta, signal, score,
         0.05 * score * specific_risk AS alpha, next_return
  FROM scored WHERE score IS NOT NULL AND specific_risk IS NOT NULL
), binned AS (
  SELECT *, ntile(10) OVER (PARTITION BY date ORDER BY alpha, barrid) AS bin FROM signal
), wide AS (
  SELECT date, avg(CASE WHEN bin = 1 THEN next_return END) AS p_1, avg(CASE WHEN bin = 2 THEN next_return END) AS p_2, avg(CASE WHEN bin = 3 THEN next_return END) AS p_3, avg(CASE WHEN bin = 4 THEN next_return END) AS p_4, avg(CASE WHEN bin = 5 THEN next_return END) AS p_5, avg(CASE WHEN bin = 6 THEN next_return END) AS p_6, avg(CASE WHEN bin = 7 THEN next_return END) AS p_7, avg(CASE WHEN bin = 8 THEN next_return END) AS p_8, avg(CASE WHEN bin = 9 THEN next_return END) AS p_9, avg(CASE WHEN bin = 10 THEN next_return END) AS p_10
  FROM binned GROUP BY date
), w2 AS (
  SELECT *, p_10 - p_1 AS spread FROM wide
), complete AS (
  SELECT date, quantile, "return" FROM (SELECT * FROM w2 WHERE p_1 IS NOT NULL AND p_2 IS NOT NULL AND p_3 IS NOT NULL AND p_4 IS NOT NULL AND p_5 IS NOT NULL AND p_6 IS NOT NULL AND p_7 IS NOT NULL AND p_8 IS NOT NULL AND p_9 IS NOT NULL AND p_10 IS NOT NULL AND spread IS NOT NULL)
  UNPIVOT ("return" FOR quantile IN (p_1, p_2, p_3, p_4, p_5, p_6, p_7, p_8, p_9, p_10, spread))
)
SELECT quantile, 252 * avg("return") AS annual_return, sqrt(252) * stddev_samp("return") AS annual_vol,
  CASE WHEN stddev_samp("return") > 0 THEN avg("return") / stddev_samp("return") END AS sharpe_ratio,
  CASE WHEN min("return") <= -1 THEN -1 ELSE exp(sum(ln(1 + "return"))) - 1 END AS total_return,
  count(*) AS n_obs
FROM complete WHERE "return" IS NOT NULL GROUP BY quantile
