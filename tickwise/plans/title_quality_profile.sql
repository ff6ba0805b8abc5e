-- Title audit: total, null, empty and blank titles, and rows kept.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE title IS NULL) AS null_titles,
       count(*) FILTER (WHERE title = '') AS empty_titles,
       count(*) FILTER (WHERE title <> '' AND NOT regexp_matches(title, '[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')) AS blank_titles,
       count(*) FILTER (WHERE regexp_matches(title, '[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')) AS kept_rows
FROM news
