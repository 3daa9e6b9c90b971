SELECT response_id, run_id, competition_code, resource, season_year, verdict,
    len(elements)::INT AS n_elements
FROM parsed_responses
