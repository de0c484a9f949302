"""The three classifiers, their shared model format, and scoring."""
