"""Jobs that profile, encode and model the wide table of hardware test runs."""
