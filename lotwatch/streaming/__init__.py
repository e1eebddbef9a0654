"""Streaming jobs that incrementally update stored tables and resume from the checkpoint in ``out_dir``.

Records arrive weeks or months after their event time, so no job sets a watermark or drops late data.
"""
