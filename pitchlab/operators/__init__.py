"""DataFrame-to-DataFrame operators: flattening, joins, windows and aggregates."""
