"""End-to-end pipelines that run several jobs in order and write their results."""
