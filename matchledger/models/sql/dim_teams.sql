SELECT team_id, team_name, short_name, tla, area_name, founded_year, venue, club_colors, crest_url,
    website
FROM stg_teams
