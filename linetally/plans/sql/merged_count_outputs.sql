-- Sum of the valid counts per word over the visible earlier count outputs.
{counts_parsed}
SELECT word, sum(cnt)::BIGINT AS cnt FROM parsed GROUP BY word
