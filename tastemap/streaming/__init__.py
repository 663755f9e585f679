"""Structured Streaming jobs that incrementally update stored tables as rating files arrive.

Each job takes a Spark session, a data folder, an ``output_dir`` and a ``Feed``, and returns the
stored table once the feed is drained. The output folder holds the stream's checkpoint, so a restarted
job resumes where it stopped and counts every row exactly once. Without a feed, the data folder's
ratings are replayed in several batches. An output folder must always be used with the same feed.

No job sets a watermark, so late ratings are never dropped.
"""
