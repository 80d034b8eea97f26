-- Career regular-season totals per player and league.
WITH latest AS (
  SELECT * FROM box_scores
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) = 1
), played AS (
  SELECT *, coalesce(season, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100)) AS season_f FROM latest
  WHERE lower(trim(season_type)) = 'regular season' AND min IS NOT NULL
)
SELECT league_id, player_id, count(DISTINCT season_f) AS seasons, count(*) AS gp,
       coalesce(sum(pts), 0)::BIGINT AS pts, coalesce(sum(reb), 0)::BIGINT AS reb,
       coalesce(sum(ast), 0)::BIGINT AS ast, min(season_f) AS first_season,
       max(season_f) AS last_season, coalesce(sum(pts), 0) / count(*) AS pts_per_game
FROM played GROUP BY league_id, player_id
