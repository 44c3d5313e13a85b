"""Writers: broker topics, text part files and time-series tables."""
