"""Streaming jobs that update tables incrementally as records arrive.

No job uses a watermark, because data can arrive more than a year late and must not be dropped.
Spark replays interrupted micro-batches, and every sink here is idempotent. A job therefore resumes
from its checkpoint without losing or duplicating rows.
"""
