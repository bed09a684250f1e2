"""Jobs that fit models on the input tables and then score them."""
