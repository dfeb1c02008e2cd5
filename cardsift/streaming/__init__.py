"""Structured Streaming jobs. None sets a watermark, because payments that arrive years late must still be processed."""
