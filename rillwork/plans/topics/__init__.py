"""Topic-level jobs: loading, archiving, exporting and metrics."""
