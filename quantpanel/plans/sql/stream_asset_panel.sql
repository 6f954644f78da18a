-- The keyed panel a delivery stream maintains: latest delivered record per key, values as delivered.
SELECT date, barrid, ticker, price, "return", specific_risk, predicted_beta, market_cap, in_universe, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY date, barrid ORDER BY loaded_at DESC) AS rn FROM asset_days
) WHERE rn = 1
