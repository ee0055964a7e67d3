"""Structured Streaming jobs over landed files.

Every job reads a folder of landed files with a declared schema, handles each
micro-batch in `foreachBatch`, and keeps its progress in a checkpoint: a
restart resumes after the last committed batch, and a batch replayed after a
failure rewrites the same partitions with the same rows, so nothing is lost
or counted twice.
"""

from marketbars.streaming.arrivals import new_raw_files, stream_new_files
from marketbars.streaming.landing import landing_counts, stream_landing_counts

__all__ = [
    "landing_counts",
    "new_raw_files",
    "stream_landing_counts",
    "stream_new_files",
]
