-- uses: standardized_fit
SELECT *, CASE WHEN impact > 0 THEN 'positive' ELSE 'non_positive' END AS direction
FROM (
    SELECT unnest(['july_ndvi', 'july_rvi', 'july_gdd']) AS feature,
        unnest(['Greenness (NDVI)', 'Volume (RVI)', 'Heat Stress (GDD)']) AS label,
        unnest([ndvi_impact, rvi_impact, gdd_impact]) AS impact
    FROM standardized_fit
)
