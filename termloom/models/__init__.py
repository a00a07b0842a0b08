"""Models learned from the index: concepts, clusters, topics, subject labels and rankings."""
