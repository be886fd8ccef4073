"""Jobs that modify stored state: extract, load, refresh, corrections and maintenance."""
