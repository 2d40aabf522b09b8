"""PII detection: find candidate spans, score them with boosted trees and select redactions by calibrated thresholds."""
