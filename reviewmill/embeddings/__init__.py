"""Word embeddings: training, similarity search and review vectorisation."""
