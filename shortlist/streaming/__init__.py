"""Streaming jobs.

Each job reads an input table as a file stream, runs with the given `StreamSettings`, and returns the
table it maintains. Rerunning with the same `out_dir` resumes where it stopped. Late data is never
dropped, so no job uses a watermark.
"""
