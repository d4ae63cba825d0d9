SELECT word, count(*) AS count
FROM text_lines, unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS t(word)
WHERE NOT regexp_full_match(line, ' +')
GROUP BY word
