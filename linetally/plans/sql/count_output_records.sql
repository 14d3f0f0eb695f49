-- Valid word<TAB>count lines of the visible earlier count outputs.
{counts_parsed}
SELECT * FROM parsed
