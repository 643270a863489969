-- uses: first_sightings
SELECT * EXCLUDE (has_footage) FROM first_sightings
