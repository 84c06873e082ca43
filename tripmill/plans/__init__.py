"""End-to-end jobs: the four-stage pipeline, its variants, and incremental loads into stored tables."""
