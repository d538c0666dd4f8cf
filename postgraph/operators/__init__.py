"""DataFrame-to-DataFrame operators: posts, statistics, graphs, walks, text, topics."""
