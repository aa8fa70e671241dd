"""Structured Streaming jobs over message topics, sockets and watched directories.

Each job stores its checkpoint and output in one directory. When restarted on that directory, it
resumes from the checkpoint, and its result does not depend on micro-batch boundaries.
"""
