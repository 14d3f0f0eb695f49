-- Places of three phrases, by comparing every run of words of every line.
{visible_corpus}
, words AS (
  SELECT file_id, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus
), phrases AS (
  SELECT unnest(['All rights reserved.', 'may contain errors.', '* *']) AS phrase
), starts AS (
  SELECT phrase, file_id, byte_offset, w, string_split(phrase, ' ') AS p, unnest(range(1, len(w) + 1)) AS position
  FROM words, phrases WHERE list_contains(w, string_split(phrase, ' ')[1])
)
SELECT phrase, file_id, byte_offset, position FROM starts
WHERE w[position:position + len(p) - 1] = p
