"""Structured Streaming jobs over file sources.

History rows may arrive months late and must still be processed, so no job uses a watermark. Jobs
with one state entry per loan or week use Spark's state store. The others keep state in tables,
where each micro-batch shuffles and writes only the data it can affect.
"""
