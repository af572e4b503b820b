"""Data lake zones (raw, quarantine, processed and curated) and the jobs that populate them."""
