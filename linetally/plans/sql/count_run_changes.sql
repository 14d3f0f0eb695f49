-- Words whose count differs between a run and the run before it.
{counts_parsed}, counts AS (
  SELECT regexp_extract(f.path, '/run=([^/]*)/[^/]*$', 1) AS run, word, sum(cnt)::BIGINT AS cnt
  FROM parsed JOIN source_files f USING (file_id)
  GROUP BY run, word
), runs AS (
  SELECT run, lag(run) OVER (ORDER BY run) AS previous FROM (SELECT DISTINCT run FROM counts)
), earlier AS (
  SELECT r.run, c.word, c.cnt FROM runs r JOIN counts c ON c.run = r.previous
), later AS (
  SELECT c.* FROM runs r JOIN counts c USING (run) WHERE r.previous IS NOT NULL
)
SELECT run, word, earlier.cnt AS previous_cnt, later.cnt AS cnt
FROM earlier FULL JOIN later USING (run, word)
WHERE earlier.cnt IS DISTINCT FROM later.cnt
