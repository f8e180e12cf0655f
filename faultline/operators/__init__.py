"""DataFrame operators: row predicates, failure sources and counts, ranking, joins, sessions, rendering."""
