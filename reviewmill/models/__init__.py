"""Trainable text models, model evaluation and model storage."""
