"""Models trained on the fact table, and their evaluation metrics."""
