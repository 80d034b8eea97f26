-- Late-arriving versions per league and date season.
WITH v AS (
  SELECT DISTINCT league_id, game_id, player_id, ingested_at, game_date FROM box_scores
), d AS (
  SELECT *, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100) AS date_season, epoch_us(ingested_at) - epoch_us(game_date) AS delay FROM v
)
SELECT league_id, date_season, count(*) AS versions,
       count(*) FILTER (WHERE delay >= 30 * 86400 * 1000000::BIGINT) AS late_versions,
       floor(max(delay) / 86400000000.0)::BIGINT AS max_delay_days,
       count(*) FILTER (WHERE delay >= 30 * 86400 * 1000000::BIGINT) / count(*) AS late_share
FROM d GROUP BY league_id, date_season
