"""Models trained on the current trips and stored in the warehouse with their evaluation metrics."""
