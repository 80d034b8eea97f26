-- Rows per league and date-derived season that lack a season or carry another one.
SELECT league_id, printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100) AS date_season, count(*) AS raw_rows,
       count(*) FILTER (WHERE season IS NULL) AS null_season,
       count(*) FILTER (WHERE season IS NOT NULL AND season <> printf('%d-%02d', CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END, (CASE WHEN month(game_date AT TIME ZONE 'UTC') >= 7 THEN year(game_date AT TIME ZONE 'UTC') ELSE year(game_date AT TIME ZONE 'UTC') - 1 END + 1) % 100)) AS mismatched
FROM box_scores GROUP BY ALL
