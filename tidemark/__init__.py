"""Incremental maintenance of analytics tables on Spark.

A target table records, per upstream source, how far that source has been
processed (its high watermark) in a ledger.  Each run freezes the current
maximum of every source, reads only the rows between the previous and the
current mark, recomputes the keys those rows touch, upserts the result and only
then commits the new marks.  Around that core the package offers typed CSV
seed loading, type-2 history, data checks and the supply-chain models that
use them.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
