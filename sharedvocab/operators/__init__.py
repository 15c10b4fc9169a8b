"""DataFrame operators: tokenizing, routing, joins, set operations, counting and ranking."""
