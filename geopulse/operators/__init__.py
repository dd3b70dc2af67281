"""DataFrame operators: validation, places and cells, counts, rankings, log hygiene."""
