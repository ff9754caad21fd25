"""Text preprocessing: cleaning, lexicon stages, vocabularies, TF-IDF and token ID sequences."""
