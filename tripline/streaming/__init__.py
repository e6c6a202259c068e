"""Streaming jobs. Micro-batch boundaries, stops and restarts never change a job's output.

Most jobs are objects with a `process(records, step)` method, which `runner.start` calls for each
micro-batch. Order-sensitive jobs expect micro-batches in arrival order, which
`ordering.ReorderBuffer` can restore; the order within a micro-batch does not matter.
"""
