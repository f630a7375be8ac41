"""Tables maintained by Structured Streaming, with one atomic commit per micro-batch."""
