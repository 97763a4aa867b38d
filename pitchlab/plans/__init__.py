"""Jobs: compositions of operators over landed tables, and their storage."""
