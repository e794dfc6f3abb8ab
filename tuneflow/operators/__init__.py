"""Reusable DataFrame operators: top-k, joins, counts, matrix product, sketches,
MinHash, graph iterations, factor-model helpers and tag suggestion."""
