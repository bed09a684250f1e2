SELECT * FROM clock_offsets
