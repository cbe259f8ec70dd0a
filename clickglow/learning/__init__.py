"""Models trained on click data, complementing hand-tuned weights and per-user history."""
