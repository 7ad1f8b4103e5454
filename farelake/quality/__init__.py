"""Data quality: declarative checks, reports, audit logging and monitoring over time."""

from farelake.quality.checks import ERROR, FAILURE, SUCCESS, WARNING, Check, verify

__all__ = ["ERROR", "FAILURE", "SUCCESS", "WARNING", "Check", "verify"]
