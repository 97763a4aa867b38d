"""Incremental jobs on Structured Streaming.

Landed deliveries are read with the file source, one micro-batch at a time
(``trigger(availableNow=True)`` for catch-up runs, or a processing-time
trigger for a continuously running job). Each micro-batch is applied with
``foreachBatch`` through the same idempotent steps as the batch jobs: the raw
zone stores each delivery once, and every result is rebuilt for the games a
batch touches. The stream checkpoint records which files are done, so a job
stopped at any point resumes without losing or repeating input, and late
lines or corrected deliveries simply rebuild their game.
"""
