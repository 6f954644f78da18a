-- Annualised trailing 252-row factor covariance per date and factor pair.
WITH f AS (
  SELECT * FROM factor_returns WHERE mkt_rf IS NOT NULL AND smb IS NOT NULL AND hml IS NOT NULL
), w AS (
  SELECT date, row_number() OVER o AS rn, 252 * covar_samp(mkt_rf, mkt_rf) OVER r AS c_mkt_rf_mkt_rf, 252 * covar_samp(mkt_rf, smb) OVER r AS c_mkt_rf_smb, 252 * covar_samp(mkt_rf, hml) OVER r AS c_mkt_rf_hml, 252 * covar_samp(smb, mkt_rf) OVER r AS c_smb_mkt_rf, 252 * covar_samp(smb, smb) OVER r AS c_smb_smb, 252 * covar_samp(smb, hml) OVER r AS c_smb_hml, 252 * covar_samp(hml, mkt_rf) OVER r AS c_hml_mkt_rf, 252 * covar_samp(hml, smb) OVER r AS c_hml_smb, 252 * covar_samp(hml, hml) OVER r AS c_hml_hml
  FROM f WINDOW o AS (ORDER BY date), r AS (ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT date, 'mkt_rf' AS factor_1, 'mkt_rf' AS factor_2, c_mkt_rf_mkt_rf AS covariance FROM w WHERE rn >= 252
UNION ALL
SELECT date, 'mkt_rf' AS factor_1, 'smb' AS factor_2, c_mkt_rf_smb AS covariance FROM w WHERE rn >= 252
UNION ALL
SELECT date, 'mkt_rf' AS factor_1, 'hml' AS factor_2, c_mkt_rf_hml AS covariance FROM w WHERE rn >= 252
UNION ALL
SELECT date, 'smb' AS factor_1, 'mkt_rf' AS factor_2, c_smb_mkt_rf AS covariance FROM w WHERE rn >= 252
UNION ALL
SELECT date, 'smb' AS factor_1, 'smb' AS factor_2, c_smb_smb AS covariance FROM w WHERE rn >= 252
UNION ALL
SELECT date, 'smb' AS factor_1, 'hml' AS factor_2, c_smb_hml AS covariance FROM w WHERE rn >= 252
UNION ALL
SELECT date, 'hml' AS factor_1, 'mkt_rf' AS factor_2, c_hml_mkt_rf AS covariance FROM w WHERE rn >= 252
UNION ALL
SELECT date, 'hml' AS factor_1, 'smb' AS factor_2, c_hml_smb AS covariance FROM w WHERE rn >= 252
UNION ALL
SELECT date, 'hml' AS factor_1, 'hml' AS factor_2, c_hml_hml AS covariance FROM w WHERE rn >= 252
