-- Well-formed visible traffic-log lines as typed records.
{flowlog_parsed}
SELECT * FROM parsed
