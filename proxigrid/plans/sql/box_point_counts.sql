WITH windows AS (
    SELECT line_id, min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
    FROM track_points
    WHERE id IS NOT NULL AND line_id IS NOT NULL AND lon BETWEEN -118.0 AND -68.0 AND lat BETWEEN 18.0 AND 50.0
    GROUP BY line_id
), places AS (
    SELECT DISTINCT id, lon, lat FROM landmark_points
    WHERE id IS NOT NULL AND lon BETWEEN -118.0 AND -68.0 AND lat BETWEEN 18.0 AND 50.0
)
SELECT line_id, min_lon, min_lat, max_lon, max_lat, count(id) AS landmark_points
FROM windows LEFT JOIN places ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
GROUP BY ALL
