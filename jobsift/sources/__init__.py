"""Sources: stored tables, captured fetches and the search requests they answer."""
