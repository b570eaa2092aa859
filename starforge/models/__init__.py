"""Models trained on warehouse data: forecasting, retention, segmentation and recommendations."""
