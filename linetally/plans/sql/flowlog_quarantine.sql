-- Visible traffic-log lines that are not well-formed records, exactly as stored.
{flowlog_parsed}
SELECT file_id, byte_offset, line FROM checked WHERE NOT ok
