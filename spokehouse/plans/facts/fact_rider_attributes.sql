-- uses: trips
SELECT filename, file_row_number, load_id, birth_year, age,
       CASE WHEN years > 65 THEN '65+' WHEN years > 50 THEN '51-65' WHEN years > 35 THEN '36-50'
            WHEN years < 18 THEN 'Under 18' WHEN years < 26 THEN '18-25'
            ELSE '26-35' END AS age_group,
       gender, gender_category, gender_category AS gender_text
FROM (SELECT *, 2026 - CAST(birth_year AS BIGINT) AS years FROM trips)
