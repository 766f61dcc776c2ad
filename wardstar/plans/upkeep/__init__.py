"""Table maintenance jobs: merges, reloads, backfills, and point-in-time history.

Jobs never modify their input directory. The first run copies the table to `output_dir`; that run
and all later runs update the copy.
"""
