-- The newest 15,000,000 cleaned headlines.
WITH c AS (
  SELECT article_id, title, CASE WHEN regexp_full_match(date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?)?')
                AND substr(date_raw, 1, 4) <> '0000'
           THEN try_strptime(substr(date_raw, 1, 10) || ' ' ||
                  CASE WHEN length(date_raw) >= 19 THEN substr(date_raw, 12, 8) ELSE '00:00:00' END,
                  '%Y-%m-%d %H:%M:%S') END AS ts
  FROM news WHERE regexp_matches(title, '[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
), r AS (
  SELECT *, row_number() OVER (ORDER BY ts DESC NULLS LAST, article_id ASC, title ASC) AS position FROM c
)
SELECT article_id, ts, title FROM r WHERE position <= 15000000
