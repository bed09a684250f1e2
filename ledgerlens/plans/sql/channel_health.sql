SELECT * FROM channel_totals
