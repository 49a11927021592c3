"""Structured Streaming jobs that update tables incrementally.

Each ``follow_*`` function processes the new files in an inbox folder and returns; the next call
resumes from its checkpoint. The corresponding ``stream_*`` job replays a stored table through it.
No watermarks are set, because late records must be processed however late they arrive.
"""
