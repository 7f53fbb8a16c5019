"""Query-level jobs. Each takes a session and the folder holding the tables, reads what it needs
and returns a DataFrame; jobs that publish or quarantine also write their tables."""
