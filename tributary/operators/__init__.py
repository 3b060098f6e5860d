"""DataFrame -> DataFrame operators: routing, aggregation, joins, windows and state."""
