"""Models trained on reviews, purchases and page events."""
