-- Visible corpus lines re-split at CR, with the byte offset of each piece.
{visible_corpus}
, prepared AS (
  SELECT file_id, byte_offset,
         CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN 3 ELSE 0 END AS bom,
         CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2)
              ELSE line END AS body
  FROM lines
), trimmed AS (
  SELECT file_id, byte_offset, bom,
         string_split(CASE WHEN ends_with(body, chr(13)) THEN left(body, length(body) - 1)
                           ELSE body END, chr(13)) AS parts
  FROM prepared
), pieces AS (
  SELECT file_id, byte_offset, bom, unnest(parts) AS piece,
         unnest(range(1, len(parts) + 1)) AS i
  FROM trimmed
)
SELECT file_id,
       byte_offset + bom + coalesce(sum(strlen(piece) + 1) OVER (
           PARTITION BY file_id, byte_offset ORDER BY i
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS byte_offset,
       piece AS line
FROM pieces
