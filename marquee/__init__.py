"""Audience analytics on streams of movie views and ratings, built on Spark.

The package turns two raw event topics (views and likes) into the tables a
movie dashboard needs: per-movie view counts by how much was watched, over all
time and over sliding windows; mean scores of likes that land close in time to
a view; per-movie reports; and best/worst leaderboards. The same DataFrame
logic serves batch backfills and Structured Streaming jobs.

Layout:

* ``sources``   -- reading landed topic files / Kafka, strict JSON decoding,
                   quarantine of bad records, replay de-duplication.
* ``functions`` -- reusable column expressions (JSON type checks, category
                   flags, id parsing, time arithmetic).
* ``operators`` -- DataFrame -> DataFrame building blocks: view aggregates,
                   time windows, the view/like band join, reports,
                   leaderboards, sketches, audits.
* ``plans``     -- batch jobs that read landed folders, compose operators and
                   publish stored tables (backfills, merges, request serving).
* ``streaming`` -- Structured Streaming versions of the stores.
"""

__all__ = ["schemas"]
