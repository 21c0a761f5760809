"""Models trained on full tables with Spark: tagging, sentiment, topics, clustering, embeddings."""
