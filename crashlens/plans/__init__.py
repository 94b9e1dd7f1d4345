"""The jobs: loading, summaries, dashboard cards, reports and models."""
