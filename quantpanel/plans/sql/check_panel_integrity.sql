-- Data-quality counts of the raw panel deliveries.
WITH records AS (
  SELECT date, barrid, ticker, price, "return", specific_risk, predicted_beta, market_cap, in_universe, loaded_at,
         count(*) AS c
  FROM asset_days GROUP BY ALL
), keys AS (
  SELECT date, barrid, count(*) AS n FROM records GROUP BY date, barrid
), raw AS (
  SELECT * FROM asset_days
)
SELECT 'exact_copies' AS "check", (SELECT sum(c - 1) FROM records)::BIGINT AS violations
UNION ALL SELECT 'corrected_keys', (SELECT count(*) FROM keys WHERE n > 1)
UNION ALL SELECT 'null_ticker', (SELECT count(*) FROM raw WHERE ticker IS NULL)
UNION ALL SELECT 'null_price', (SELECT count(*) FROM raw WHERE price IS NULL)
UNION ALL SELECT 'null_return', (SELECT count(*) FROM raw WHERE "return" IS NULL)
UNION ALL SELECT 'null_specific_risk', (SELECT count(*) FROM raw WHERE specific_risk IS NULL)
UNION ALL SELECT 'null_predicted_beta', (SELECT count(*) FROM raw WHERE predicted_beta IS NULL)
UNION ALL SELECT 'null_market_cap', (SELECT count(*) FROM raw WHERE market_cap IS NULL)
UNION ALL SELECT 'null_in_universe', (SELECT count(*) FROM raw WHERE in_universe IS NULL)
UNION ALL SELECT 'nan_return', (SELECT count(*) FROM raw WHERE isnan("return"))
UNION ALL SELECT 'nonpositive_price', (SELECT count(*) FROM raw WHERE price <= 0 AND NOT isnan(price))
UNION ALL SELECT 'wipeout_return', (SELECT count(*) FROM raw WHERE "return" <= -100 AND NOT isnan("return"))
UNION ALL SELECT 'late_records', (SELECT count(*) FROM raw
  WHERE CAST(timezone('UTC', loaded_at) AS DATE) - date > 1)
