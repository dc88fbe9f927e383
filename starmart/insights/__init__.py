"""Warehouse analytics: duplicate detection, basket analysis, segmentation, risk and forecasting."""
