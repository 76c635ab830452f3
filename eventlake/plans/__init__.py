"""Jobs: one function ``(spark, tables_dir) -> DataFrame`` per report or pipeline run.

* ``source_health``: the topic record log (subscription, decoding, parsing, lateness, load);
* ``ingest_jobs``: landing the log into the raw table;
* ``raw_quality``: validation and reports over the raw table, the acceptance query;
* ``silver_metrics``, ``behaviour``, ``marts``, ``approx``: warehouse metrics over silver;
* ``backfill``: flat action tables as event messages, published and replayed;
* ``stream_jobs``: live-stream aggregates, staging and quarantine.
"""
