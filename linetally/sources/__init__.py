"""Reading and writing: landing tables, text and TSV files, ordered text output."""
