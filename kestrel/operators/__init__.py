"""DataFrame -> DataFrame operators: running aggregates, windows, sessions, routing."""
