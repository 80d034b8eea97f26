-- How many feed player ids the name directory knows, per league.
WITH feed AS (SELECT DISTINCT league_id, player_id FROM box_scores),
ids AS (SELECT DISTINCT id FROM player_directory),
per AS (
  SELECT league_id, count(*) AS feed_players,
         count(*) FILTER (WHERE player_id IN (SELECT id FROM ids)) AS in_directory
  FROM feed GROUP BY league_id
), donly AS (
  SELECT league_id, count(DISTINCT id) AS dir_only FROM player_directory
  WHERE id NOT IN (SELECT DISTINCT player_id FROM box_scores) GROUP BY league_id
)
SELECT per.league_id, feed_players, in_directory, in_directory / feed_players AS share,
       coalesce(dir_only, 0)::BIGINT AS dir_only
FROM per LEFT JOIN donly USING (league_id)
