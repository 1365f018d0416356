"""Structured Streaming jobs that update results incrementally.

Each job takes a streaming DataFrame and a folder for its checkpoint and results. When restarted
with the same folder, it resumes from the checkpoint. No job uses a watermark, so late data is
never dropped and results do not depend on batch size or arrival order.
"""
