WITH ${evaluation_entries}
FROM entries
