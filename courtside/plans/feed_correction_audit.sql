-- Feed re-sends per league and date season.
WITH k AS (
  SELECT league_id, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100) AS date_season, game_id, player_id,
         count(*) AS raw_rows, count(DISTINCT ingested_at) AS versions
  FROM box_scores GROUP BY ALL
)
SELECT league_id, date_season, sum(raw_rows)::BIGINT AS raw_rows, sum(versions)::BIGINT AS versions,
       (sum(raw_rows) - sum(versions))::BIGINT AS exact_repeats, count(*) AS n_keys,
       count(*) FILTER (WHERE versions >= 2) AS corrected_keys
FROM k GROUP BY ALL
