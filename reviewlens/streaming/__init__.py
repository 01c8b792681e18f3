"""Structured Streaming jobs that update results incrementally.

No stream uses a watermark, because late rows must never be dropped. Each job stores its
checkpoint and its tables in one folder; restart it with the same folder to resume.
"""
