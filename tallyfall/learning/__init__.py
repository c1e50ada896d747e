"""Models trained on warehouse data: risk, propensity, segmentation, text analysis and forecasting."""
