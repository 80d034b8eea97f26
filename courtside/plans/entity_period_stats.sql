-- Per player, league and season: regular-season games played and per-game averages
-- from the latest version of every (game_id, player_id).
WITH latest AS (
  SELECT * FROM box_scores
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) = 1
), played AS (
  SELECT *, coalesce(season, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100)) AS season_f,
         trim(regexp_replace(player_name, '\s+', ' ', 'g')) AS name_c
  FROM latest
  WHERE lower(trim(season_type)) = 'regular season' AND min IS NOT NULL
)
SELECT league_id, season_f AS season, player_id,
       arg_max(team_id, (game_date, game_id)) AS team_id,
       arg_max(name_c, (game_date, game_id)) AS player_name,
       count(*) AS gp,
       avg(min) AS min, avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast,
       avg(stl) AS stl, avg(blk) AS blk,
       sum(fgm) FILTER (WHERE fgm IS NOT NULL AND fga IS NOT NULL)
         / nullif(sum(fga) FILTER (WHERE fgm IS NOT NULL AND fga IS NOT NULL), 0) AS fg_pct,
       sum(fg3m) FILTER (WHERE fg3m IS NOT NULL AND fg3a IS NOT NULL)
         / nullif(sum(fg3a) FILTER (WHERE fg3m IS NOT NULL AND fg3a IS NOT NULL), 0) AS fg3_pct,
       sum(ftm) FILTER (WHERE ftm IS NOT NULL AND fta IS NOT NULL)
         / nullif(sum(fta) FILTER (WHERE ftm IS NOT NULL AND fta IS NOT NULL), 0) AS ft_pct
FROM played
GROUP BY league_id, season_f, player_id
