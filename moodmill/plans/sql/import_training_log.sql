WITH ${training_entries}
FROM entries
