"""pitchlab: football (soccer) tracking analytics on Spark DataFrames.

The library turns landed match documents and per-frame tracking lines into
curated game, player and tracking tables, and derives movement, spacing,
possession and intensity analytics from them for many games in one job.

Every operator is a function of DataFrames (or of Columns) built from Spark's
native expressions, so Catalyst plans the work and the executors run it; only
the ``io``-style functions in :mod:`pitchlab.sources`, :mod:`pitchlab.plans`
and :mod:`pitchlab.streaming` touch storage.
"""

from pitchlab.lineage import Run

__all__ = ["Run"]
