"""Classifier that predicts an article's section from its text and news desk."""
