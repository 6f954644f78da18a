-- Per run: mean, worst and latest drawdown and the longest spell under water.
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
), weights AS (
  SELECT DISTINCT run_id, date, barrid, weight FROM run_weights WHERE weight IS NOT NULL
), daily AS (
  SELECT w.run_id, w.date, sum(w.weight * coalesce(f.next_return, 0)) AS "return"
  FROM weights w LEFT JOIN fwd f ON f.date = w.date AND f.barrid = w.barrid
  GROUP BY w.run_id, w.date
), cum AS (
  SELECT run_id, date, "return",
    CASE WHEN max(CASE WHEN "return" <= -1 THEN 1 END) OVER r IS NULL
      THEN sum(ln(1 + "return")) OVER r END AS cumulative_log_return
  FROM daily WINDOW r AS (PARTITION BY run_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), dd AS (
  SELECT *, exp(cumulative_log_return - max(cumulative_log_return) OVER (PARTITION BY run_id ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown
  FROM cum
), clean AS (
  SELECT * FROM dd WHERE drawdown IS NOT NULL
), blocks AS (
  SELECT *, sum(CASE WHEN drawdown >= 0 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk FROM clean
), spells AS (
  SELECT run_id, blk, count(CASE WHEN drawdown < 0 THEN 1 END) AS len FROM blocks GROUP BY run_id, blk
)
SELECT c.run_id, avg(drawdown) AS mean_drawdown, min(drawdown) AS max_drawdown, arg_max(drawdown, date) AS current_drawdown,
  (SELECT max(len) FROM spells s WHERE s.run_id = c.run_id) AS longest_underwater
FROM clean c GROUP BY c.run_id
