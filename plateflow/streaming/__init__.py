"""Structured Streaming jobs.

Like a batch job, each is a function of `(spark, data_dir, out_dir)`. By default it processes all
available files, stops, and returns its current result. Calling it again with the same `out_dir`
resumes from the checkpoint. Set `every` to a trigger interval, such as "30 seconds", to keep it
running instead. `files_per_batch` limits the size of a micro-batch.

By default there is no watermark: late requests are always processed, and redelivered requests are
deduplicated regardless of the delay.
"""
