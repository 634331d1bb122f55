"""Text preprocessing: tokenization, vocabularies, bag-of-words and TF-IDF vectors, and note profiling."""
