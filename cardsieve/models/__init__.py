"""Models trained on transactions and analyst review labels."""
