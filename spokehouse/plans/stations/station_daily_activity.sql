-- uses: visits
SELECT station_id, station_name, latitude, longitude, visit_date AS activity_date,
       count(bikeid) AS activities,
       count(bikeid) FILTER (usertype = 'Subscriber') AS subscriber_activities,
       count(bikeid) FILTER (usertype = 'Customer') AS customer_activities
FROM (SELECT DISTINCT * EXCLUDE (other_time, loaded_at) FROM visits)
GROUP BY ALL
