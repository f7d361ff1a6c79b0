"""Graph operations on twins and their links: joins, summaries and traversals of any depth."""
