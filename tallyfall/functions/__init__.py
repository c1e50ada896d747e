"""Generic column expressions and DataFrame operations with no subscription-specific logic."""
