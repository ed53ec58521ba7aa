"""The weather and flight data work, as DataFrame-to-DataFrame functions."""
