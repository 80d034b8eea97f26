-- Players with two or more teams within one regular season.
WITH latest AS (
  SELECT * FROM box_scores
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) = 1
), played AS (
  SELECT *, coalesce(season, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100)) AS season_f FROM latest
  WHERE lower(trim(season_type)) = 'regular season' AND min IS NOT NULL
), per_team AS (
  SELECT league_id, season_f, player_id, team_id, min(game_date) AS first_date
  FROM played GROUP BY ALL
), teams AS (
  SELECT league_id, season_f, player_id, count(*)::INT AS n_teams,
         list(team_id ORDER BY first_date, team_id) AS teams
  FROM per_team GROUP BY ALL
), last_team AS (
  SELECT league_id, season_f, player_id, arg_max(team_id, (game_date, game_id)) AS last_team_id
  FROM played GROUP BY ALL
)
SELECT t.league_id, t.season_f AS season, t.player_id, n_teams, teams, last_team_id
FROM teams t JOIN last_team USING (league_id, season_f, player_id)
WHERE n_teams >= 2
