"""Long-running streaming jobs.

Each ``start_*`` function starts a checkpointed streaming query that can be stopped and resumed.
A companion function taking ``(spark, data_dir)`` runs the job over a whole table and returns the result.
No job uses a watermark, because late rows must be processed like any others.
"""
