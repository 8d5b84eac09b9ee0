"""Structured Streaming jobs over the comment archive.

Comments arrive as Parquet files, read with a declared schema and a
checkpoint, so a stopped stream resumes where it left off.

* ``comments.run_comment_stream`` appends each micro-batch's newest row per
  id to a version log (one folder per batch, rewritten whole if the batch is
  replayed, so a replay never doubles rows); the deduplicated table is each
  id's newest version in the log.  Non-additive views (author sessions)
  recompute only the units a batch touched.
* ``deltas.run_delta_view`` keeps additive views (hourly activity, daily
  mentions) as summed deltas: an id that gets a newer version leaves its old
  units and enters its new ones, and each batch writes only its net deltas.
* ``comments.watermarked_daily_counts`` finalises each day once the event
  time watermark has passed it.
"""
