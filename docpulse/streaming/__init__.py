"""Live jobs over the activity and control topics, built on Structured Streaming."""
