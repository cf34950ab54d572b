-- The distinct entries of the newest valid directory copy.
SELECT DISTINCT entry_no, cik, ticker, title, loaded_at FROM {directory_entries} WHERE is_newest
