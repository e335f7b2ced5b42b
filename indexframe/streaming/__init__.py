"""Streaming jobs. Each stores its checkpoint next to its output and resumes from it on restart.

Releases may arrive months late and must still be processed, so no job uses a watermark.
"""
