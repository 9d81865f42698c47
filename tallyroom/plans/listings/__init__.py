"""Read, profile, clean and export crawled product listings."""
