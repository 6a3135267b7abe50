"""Writers: JSON lines, text, search documents, bucketed tables and reject folders."""
