"""Structured Streaming jobs with the signature ``(spark, data_dir, output_dir, files_per_batch)``.

Each call processes all available files, updates the tables in `output_dir` and returns the current
result. The next call with the same `output_dir` resumes from the checkpoint, even after a crash.
Late data is never dropped, so there are no watermarks, and state is stored on disk.
The ``sql`` directory contains the reference SQL that the tests compare each final result against.
"""
