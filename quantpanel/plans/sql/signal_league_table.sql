-- Backtested signals ranked by the Sharpe ratio of their runs' mean return per unit of leverage.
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
), unit AS (
  SELECT w.run_id, w.date, sum(w.weight * coalesce(f.next_return, 0)) / sum(abs(w.weight)) AS r
  FROM weights w LEFT JOIN fwd f ON f.date = w.date AND f.barrid = w.barrid
  GROUP BY w.run_id, w.date HAVING sum(abs(w.weight)) > 0
), named AS (
  SELECT lower(trim(signal_name)) AS signal_name, run_id, date, r FROM unit JOIN backtest_runs USING (run_id)
), days AS (
  SELECT signal_name, date, avg(r) AS r FROM named GROUP BY ALL
), figures AS (
  SELECT signal_name, count(*) AS n_dates, 252 * avg(r) AS annual_return, sqrt(252) * stddev_samp(r) AS annual_vol FROM days GROUP BY ALL
), ratios AS (
  SELECT *, CASE WHEN annual_vol > 0 THEN annual_return / annual_vol END AS sharpe_ratio FROM figures
)
SELECT signal_name, (SELECT count(DISTINCT run_id) FROM named n WHERE n.signal_name = ratios.signal_name) AS n_runs,
  n_dates, annual_return, annual_vol, sharpe_ratio,
  row_number() OVER (ORDER BY sharpe_ratio DESC NULLS LAST, signal_name) AS rank
FROM ratios
