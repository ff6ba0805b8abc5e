-- Headlines whose title has a character that is neither white space nor a separator control.
SELECT article_id, date_raw, title FROM news
WHERE regexp_matches(title, '[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
