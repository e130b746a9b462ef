"""DataFrame -> DataFrame operators: records, rolling, windows, joins, lateness."""
