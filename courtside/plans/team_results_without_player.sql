-- Per player, season and team: the team's regular-season results in games the player played
-- and in games the player missed, between the player's first and last listed game for it.
WITH box AS (
  SELECT *, year(game_date AT TIME ZONE 'UTC' - INTERVAL 6 MONTH) AS y FROM box_scores
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at DESC) = 1
), team AS (
  SELECT *, year(game_date AT TIME ZONE 'UTC' - INTERVAL 6 MONTH) AS y FROM team_games
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY ingested_at DESC) = 1
), listed AS (
  SELECT league_id, coalesce(season, printf('%d-%02d', y, (y + 1) % 100)) AS season, player_id, team_id, game_id, game_date, min
  FROM box WHERE lower(trim(season_type)) = 'regular season'
), games AS (
  SELECT league_id, coalesce(season, printf('%d-%02d', y, (y + 1) % 100)) AS season, team_id, game_id, game_date, pts - opp_pts AS margin
  FROM team WHERE lower(trim(season_type)) = 'regular season'
), stays AS (
  SELECT league_id, season, player_id, team_id, min(game_date) AS since, max(game_date) AS until FROM listed GROUP BY ALL
), met AS (
  SELECT s.league_id, s.season, s.player_id, s.team_id, g.margin, p.game_id IS NOT NULL AS played
  FROM stays s JOIN games g ON g.league_id = s.league_id AND g.season = s.season AND g.team_id = s.team_id
    AND g.game_date BETWEEN s.since AND s.until
  LEFT JOIN listed p ON p.game_id = g.game_id AND p.player_id = s.player_id AND p.team_id = s.team_id AND p.min IS NOT NULL
)
SELECT league_id, season, player_id, team_id,
       count(*) FILTER (WHERE played) AS played, count(*) FILTER (WHERE NOT played) AS missed,
       avg((margin > 0)::int) FILTER (WHERE played) AS win_share_played,
       avg((margin > 0)::int) FILTER (WHERE NOT played) AS win_share_missed,
       avg(margin) FILTER (WHERE played) AS margin_played, avg(margin) FILTER (WHERE NOT played) AS margin_missed,
       avg(margin) FILTER (WHERE played) - avg(margin) FILTER (WHERE NOT played) AS margin_gain
FROM met GROUP BY ALL
