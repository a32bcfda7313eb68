-- uses: site_optical_pixels
SELECT site_id, scene_id, date, sum(coverage) AS total_weight, sum(coverage * ndvi) / sum(coverage) AS ndvi
FROM site_optical_pixels
WHERE cloud_pct < 50 AND ndvi IS NOT NULL AND isfinite(coverage) AND coverage > 0
GROUP BY site_id, scene_id, date
