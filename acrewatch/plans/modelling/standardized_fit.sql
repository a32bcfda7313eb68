-- The least-squares fit of yield on the three z-scores, by Cramer's rule on their correlations.
-- uses: standardized_features
WITH moments AS (
    SELECT avg(yield_bu_acre) AS intercept,
        corr(z_ndvi, z_rvi) AS p, corr(z_ndvi, z_gdd) AS q, corr(z_rvi, z_gdd) AS r,
        covar_samp(z_ndvi, yield_bu_acre) AS u,
        covar_samp(z_rvi, yield_bu_acre) AS v,
        covar_samp(z_gdd, yield_bu_acre) AS w,
        1 + 2 * p * q * r - p * p - q * q - r * r AS determinant
    FROM standardized_features
)
SELECT intercept,
    (u * (1 - r * r) + v * (q * r - p) + w * (p * r - q)) / determinant AS ndvi_impact,
    (u * (q * r - p) + v * (1 - q * q) + w * (p * q - r)) / determinant AS rvi_impact,
    (u * (p * r - q) + v * (p * q - r) + w * (1 - p * p)) / determinant AS gdd_impact
FROM moments
