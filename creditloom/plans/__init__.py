"""End-to-end pipelines from raw input to stored scores. Stages can be resumed or run separately."""
