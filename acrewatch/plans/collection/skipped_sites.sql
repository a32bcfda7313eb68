-- uses: optical_scene_means, radar_scene_means
WITH counted AS (
    SELECT site_id,
        (SELECT count(*) FROM optical_scene_means m WHERE m.site_id = s.site_id) AS optical_scenes,
        (SELECT count(*) FROM radar_scene_means m WHERE m.site_id = s.site_id) AS radar_scenes
    FROM sites s
)
SELECT *, CASE WHEN optical_scenes > 0 THEN 'no_radar' WHEN radar_scenes > 0 THEN 'no_optical' ELSE 'neither' END AS reason
FROM counted
WHERE optical_scenes = 0 OR radar_scenes = 0
