"""End-to-end jobs that read input paths, produce results and persist state between runs."""
