"""Structured Streaming jobs of the ride lake."""

from .refine_stream import start_refine_stream

__all__ = ["start_refine_stream"]
