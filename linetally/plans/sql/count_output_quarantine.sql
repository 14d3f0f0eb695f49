-- Invalid lines of the visible earlier count outputs, exactly as stored.
{counts_parsed}
SELECT file_id, byte_offset, line FROM checked WHERE NOT ok
