"""Structured Streaming jobs over usage records that arrive as files, in ``loaded_at`` order.

Every job writes each batch exactly once, so results do not depend on batch boundaries or restarts.
"""
