"""Models trained on screening results: default scoring, segmentation and anomaly detection."""
