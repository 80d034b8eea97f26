-- Top ten players per league, season and statistic (pts, reb, ast) by regular-season
-- per-game average, ties by player id, from the latest version of every game row.
WITH latest AS (
  SELECT * FROM box_scores
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) = 1
), played AS (
  SELECT *, coalesce(season, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100)) AS season_f
  FROM latest
  WHERE lower(trim(season_type)) = 'regular season' AND min IS NOT NULL
), stats AS (
  SELECT league_id, season_f AS season, player_id,
         avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast
  FROM played GROUP BY ALL
), long AS (
  SELECT league_id, season, 'pts' AS metric, player_id, pts AS value FROM stats
  UNION ALL SELECT league_id, season, 'reb', player_id, reb FROM stats
  UNION ALL SELECT league_id, season, 'ast', player_id, ast FROM stats
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY league_id, season, metric
                                    ORDER BY value DESC, player_id) AS INTEGER) AS rank
  FROM long WHERE value IS NOT NULL
)
SELECT league_id, season, metric, rank, player_id, value FROM ranked WHERE rank <= 10
