"""Models trained on the roster: imputation, risk scoring, matching, segmentation and rules."""
