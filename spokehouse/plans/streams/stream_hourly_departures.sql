-- uses: hourly_departures
SELECT * FROM hourly_departures
