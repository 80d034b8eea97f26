-- Clean team game rows: latest version per (game_id, team_id), season filled from the
-- date, phase spelled canonically; versions with a tied score, a result that
-- contradicts the score or a season that contradicts the date are left out.
WITH latest AS (
  SELECT * FROM team_games
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY ingested_at DESC) = 1
), labelled AS (
  SELECT *, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100) AS date_season
  FROM latest
)
SELECT game_id, team_id, league_id, coalesce(season, date_season) AS season,
       CASE lower(trim(season_type)) WHEN 'regular season' THEN 'Regular Season'
            WHEN 'playoffs' THEN 'Playoffs' WHEN 'pre season' THEN 'Pre Season'
            ELSE trim(season_type) END AS season_type,
       game_date, opponent_team_id, is_home, pts, opp_pts, possessions, wl, ingested_at
FROM labelled
WHERE pts <> opp_pts
  AND (wl IS NULL OR wl = CASE WHEN pts > opp_pts THEN 'W' ELSE 'L' END)
  AND (season IS NULL OR season = date_season)
