"""Tables updated incrementally by Structured Streaming as source files arrive.

Late data is always accepted, so no query uses a watermark. Results are independent of the arrival
order of streamed rows, batch sizes and restarts.
"""
