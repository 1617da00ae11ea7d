-- Period codes and the year and title length interaction.
SELECT profile_id, start_year::BIGINT * 100 + start_month AS year_month,
    (start_month % 4 + 4) % 4 AS season, start_year::BIGINT * name_length AS year_name_interaction
FROM game_profiles
