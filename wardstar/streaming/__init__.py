"""Streaming jobs. Each processes the data added since its last run in micro-batches, then stops.

No job uses a watermark, because submissions can arrive weeks late and must not be dropped.
Checkpoints are stored under the job's `output_dir`, so rerunning with the same directory resumes it.
"""
