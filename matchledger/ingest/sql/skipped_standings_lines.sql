SELECT response_id, entry_index, line_index, competition_code, season_id,
    if(standing_type IS NULL, 'no_type', 'no_team') AS reason
FROM response_elements
WHERE standing_type IS NULL OR entity_id IS NULL
