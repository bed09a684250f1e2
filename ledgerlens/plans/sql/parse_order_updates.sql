SELECT * FROM checked_updates
