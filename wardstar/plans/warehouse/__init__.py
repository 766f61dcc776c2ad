"""The star schema: staging views, dimensions, facts, the hospital mart, and build orchestration."""
