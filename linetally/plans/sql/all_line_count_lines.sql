-- word<TAB>count lines of the counts over every stored corpus line, in word order.
SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM (SELECT word, count(*) AS cnt
      FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
      GROUP BY word)
ORDER BY word
