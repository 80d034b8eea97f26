-- Clean player game rows: latest version per (game_id, player_id), season filled from
-- the date, phase spelled canonically, name white space tidied; versions whose season
-- contradicts the date or whose points contradict the made shots are left out.
WITH latest AS (
  SELECT * FROM box_scores
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) = 1
), labelled AS (
  SELECT *, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100) AS date_season
  FROM latest
)
SELECT game_id, player_id, team_id, league_id, coalesce(season, date_season) AS season,
       CASE lower(trim(season_type)) WHEN 'regular season' THEN 'Regular Season'
            WHEN 'playoffs' THEN 'Playoffs' WHEN 'pre season' THEN 'Pre Season'
            ELSE trim(season_type) END AS season_type,
       game_date, trim(regexp_replace(player_name, '\s+', ' ', 'g')) AS player_name,
       min, pts, reb, ast, stl, blk, tov, fgm, fga, fg3m, fg3a, ftm, fta, plus_minus, wl,
       status_note, ingested_at
FROM labelled
WHERE (season IS NULL OR season = date_season)
  AND NOT coalesce(pts <> 2 * fgm + fg3m + ftm, false)
