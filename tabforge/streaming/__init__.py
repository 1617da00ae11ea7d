"""Structured Streaming jobs that incrementally update tables as listings and scores arrive.

Each job processes the files that have arrived since its last run and then stops, so it can run on
any schedule. Its checkpoint is stored in its output directory. Restarting with the same directory
after a stop or a crash neither loses nor duplicates input.
"""
