-- Regular-season records and standings per team, league and season from the latest
-- version of every (game_id, team_id): rank by win rate (missing last), wins, team id.
WITH latest AS (
  SELECT * FROM team_games
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY ingested_at DESC) = 1
), rows AS (
  SELECT *, coalesce(season, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100)) AS season_f
  FROM latest WHERE lower(trim(season_type)) = 'regular season'
), agg AS (
  SELECT league_id, season_f AS season, team_id, count(*) AS games,
         count(*) FILTER (WHERE wl = 'W') AS w, count(*) FILTER (WHERE wl = 'L') AS l
  FROM rows GROUP BY ALL
), rated AS (
  SELECT *, w / nullif(w + l, 0) AS w_pct FROM agg
)
SELECT league_id, season, team_id, games, w, l, w_pct,
       CAST(row_number() OVER (PARTITION BY league_id, season
                               ORDER BY w_pct DESC NULLS LAST, w DESC, team_id) AS INTEGER)
         AS standing
FROM rated
