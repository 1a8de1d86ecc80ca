"""Tables maintained incrementally by Structured Streaming.

Stores send corrections weeks late and none may be dropped, so no stream uses a watermark.
Each stream keeps its checkpoint and output table in one folder; restart it with the same folder
to resume. With a trigger ``interval`` such as "1 minute" it runs until stopped. Without one it
processes all available data and terminates.
"""
