"""Structured Streaming jobs. Each `start_*` function starts a job and returns its query.

Pass a trigger interval as `every`, such as "10 seconds", to keep a job running. Without it, the job
processes all available data and stops, which suits scheduled runs. In both modes it resumes from
its checkpoint.

Late and duplicate records can arrive days later, and each record must be counted exactly once. A
watermark would drop late data, and operator state would grow unbounded without one. Stateful jobs
therefore store their history in the tables defined in `state`. Each micro-batch reads only the
hours or keys it affects and appends only its changes. Every step is idempotent, so a batch can
safely be replayed after a failure.
"""
