"""Models trained on the link graph, and their evaluation metrics."""
