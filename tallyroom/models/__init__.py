"""Machine learning models for the retail tables. Each job writes evaluation metrics alongside its output."""
