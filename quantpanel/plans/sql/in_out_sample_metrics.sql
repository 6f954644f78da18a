-- Spread and rank IC statistics before, after and across 2018-01-01.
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
  SELECT *, ntile(5) OVER (PARTITION BY date ORDER BY alpha, barrid) AS bin FROM signal
), wide AS (
  SELECT date,
    avg(CASE WHEN bin = 1 THEN next_return END) AS p_1, avg(CASE WHEN bin = 2 THEN next_return END) AS p_2,
    avg(CASE WHEN bin = 3 THEN next_return END) AS p_3, avg(CASE WHEN bin = 4 THEN next_return END) AS p_4,
    avg(CASE WHEN bin = 5 THEN next_return END) AS p_5
  FROM binned GROUP BY date
), wide5 AS (
  SELECT *, p_5 - p_1 AS spread FROM wide
), long5 AS (
  SELECT date, quantile, "return" FROM wide5 UNPIVOT INCLUDE NULLS ("return" FOR quantile IN (p_1, p_2, p_3, p_4, p_5, spread))
), pairs AS (
  SELECT date, alpha, next_return FROM signal WHERE next_return IS NOT NULL
), ranked AS (
  SELECT date,
    (rank() OVER (PARTITION BY date ORDER BY alpha) + count(*) OVER (PARTITION BY date ORDER BY alpha)) / 2.0 AS x,
    (rank() OVER (PARTITION BY date ORDER BY next_return) + count(*) OVER (PARTITION BY date ORDER BY next_return)) / 2.0 AS y
  FROM pairs
), ics0 AS (
  SELECT date, CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
    THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS ic
  FROM ranked GROUP BY date
), ics AS (
  SELECT d.date, ics0.ic FROM (SELECT DISTINCT date FROM signal) d LEFT JOIN ics0 USING (date)
), labelled AS (
  SELECT 'full' AS sample UNION ALL SELECT 'in' UNION ALL SELECT 'out'
), spread AS (
  SELECT date, spread FROM wide5 WHERE p_1 IS NOT NULL AND p_2 IS NOT NULL AND p_3 IS NOT NULL AND p_4 IS NOT NULL
    AND p_5 IS NOT NULL AND spread IS NOT NULL
), s AS (
  SELECT sample, count(*) AS n_obs, 252 * avg(spread) AS annual_return,
    CASE WHEN stddev_samp(spread) > 0 THEN avg(spread) / stddev_samp(spread) END AS sharpe_ratio
  FROM (SELECT 'full' AS sample, spread FROM spread UNION ALL
        SELECT CASE WHEN date <= DATE '2018-01-01' THEN 'in' ELSE 'out' END, spread FROM spread) GROUP BY sample
), i AS (
  SELECT sample, avg(ic) AS ic_mean, CASE WHEN stddev_samp(ic) > 0 THEN avg(ic) / stddev_samp(ic) END AS icir
  FROM (SELECT 'full' AS sample, ic FROM ics UNION ALL
        SELECT CASE WHEN date <= DATE '2018-01-01' THEN 'in' ELSE 'out' END, ic FROM ics) GROUP BY sample
)
SELECT l.sample, coalesce(s.n_obs, 0) AS n_obs, s.annual_return, s.sharpe_ratio, i.ic_mean, i.icir
FROM labelled l LEFT JOIN s USING (sample) LEFT JOIN i USING (sample)
