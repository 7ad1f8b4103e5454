"""Streaming jobs that incrementally update output tables as files and notifications arrive.

None of them uses a watermark: trips arrive weeks late and some are dated decades ahead, so a single
bad timestamp would advance the watermark and cause all subsequent data to be dropped.
"""
