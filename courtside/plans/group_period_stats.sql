-- Per team, league and season: regular-season games, wins, win rate and ratings
-- from the latest version of every (game_id, team_id).
WITH latest AS (
  SELECT * FROM team_games
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY ingested_at DESC) = 1
), rows AS (
  SELECT *, coalesce(season, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100)) AS season_f FROM latest
  WHERE lower(trim(season_type)) = 'regular season'
), agg AS (
  SELECT league_id, season_f AS season, team_id, count(*) AS games,
         count(*) FILTER (WHERE wl = 'W') AS w, count(*) FILTER (WHERE wl = 'L') AS l,
         100.0 * sum(pts) FILTER (WHERE possessions IS NOT NULL)
           / nullif(sum(possessions), 0) AS off_rating,
         100.0 * sum(opp_pts) FILTER (WHERE possessions IS NOT NULL)
           / nullif(sum(possessions), 0) AS def_rating
  FROM rows GROUP BY ALL
)
SELECT league_id, season, team_id, games, w, l, w / nullif(w + l, 0) AS w_pct,
       off_rating, def_rating, off_rating - def_rating AS net_rating
FROM agg
