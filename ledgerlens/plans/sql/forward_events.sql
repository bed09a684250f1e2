SELECT * FROM forwarded_hits
