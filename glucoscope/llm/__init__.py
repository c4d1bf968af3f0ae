"""Text operators for preparing and measuring training corpora."""
