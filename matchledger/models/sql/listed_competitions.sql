SELECT competition_code, nullif(competition_name, '') AS competition_name
FROM competitions
