"""DataFrame-to-DataFrame operators: relational, ordered scans, text, graph, similarity, models."""
