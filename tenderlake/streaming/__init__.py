"""Structured Streaming jobs.

No job uses a watermark: notices can first arrive weeks late, and late data must never be dropped.
Each job stores its checkpoint and results under one output directory and resumes from it on restart.
"""
