"""Structured Streaming jobs that process report files as they arrive in a folder.

Every job writes each result row exactly once and resumes from its checkpoint on restart.
"""
