"""Models trained on transactions, bars and analyst labels."""
