"""Streaming jobs: incremental ingest, indicator refresh, upserts, windowed counts.

Every job reads a folder of landed files with Structured Streaming, keeps its
progress in a checkpoint under the shared folder, and can be run repeatedly
with `trigger(availableNow=True)`: each run processes only files that are new
since the last one, and a stopped run resumes where it left off.
"""
