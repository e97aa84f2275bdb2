"""Multi-step pipelines: refreshing the sheet and publishing its outputs."""
