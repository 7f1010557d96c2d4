"""Models trained on site history: prediction, user segmentation, suspicious account detection."""
